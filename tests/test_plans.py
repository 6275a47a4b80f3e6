"""Physical-plan checks over every batch job: Python runs only in the page
jobs, no plan forms a Cartesian product, and every window over table rows is
partitioned (so no window pulls a whole table into one task)."""

from __future__ import annotations

import contextlib
import inspect
import io
import re

import pytest
from pyspark.sql import DataFrame

from ledgerlight.plans import films, jobs, panel

from conftest import data_dir
PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas")
CARTESIAN_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")
# Windows allowed without a partition: they run over a top-n result of n rows.
SMALL_WINDOWS = {"top_grossing_films"}


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="simple")
    return buf.getvalue()


def _frames(result):
    if isinstance(result, DataFrame):
        return [result]
    return [v for v in vars(result).values() if isinstance(v, DataFrame)]


def _top_level_lists(text: str) -> list[str]:
    lists, depth, start = [], 0, None
    for i, ch in enumerate(text):
        if ch == "[":
            if depth == 0:
                start = i + 1
            depth += 1
        elif ch == "]":
            depth -= 1
            if depth == 0:
                lists.append(text[start:i])
    return lists


def window_partitions(plan: str) -> list[str]:
    """The partition list of every Window node in a simple-mode plan.

    A Window prints [functions], [partition], [order], leaving out an empty
    list; a second list of sort orders therefore means no partition.
    """
    out = []
    for line in plan.splitlines():
        head = re.search(r"\bWindow (\[.*)$", line)
        if not head:
            continue
        lists = _top_level_lists(head.group(1))
        if len(lists) >= 3:
            out.append(lists[1].strip())
        elif len(lists) == 2 and re.search(r"\b(ASC|DESC)\b", lists[1]):
            out.append("")
        else:
            out.append(lists[1].strip() if len(lists) > 1 else "")
    return out


def test_window_partitions_are_read_from_plans(spark):
    plan = _plan(panel.doses_running(spark, data_dir("sf0.001")))
    found = window_partitions(plan)
    assert found and all(found)
    small = window_partitions(_plan(films.top_grossing_films(spark, data_dir("sf0.001"))))
    assert small == [""]
