"""Extracting fields and repeated records from stored HTML pages.

``extract`` is the one Python step of the page jobs: a ``mapInArrow`` that
parses each page once, inside the task that read it, and emits only the
extracted text, in blocks of bounded size, so that a task's memory does not
grow with its pages. Everything after it (stripping, joining, de-duplicating,
link following) is ordinary Spark SQL on those small columns, so raw HTML
never crosses a shuffle.

Output layout: per page one row with ``item = 0`` carrying the page-level
fields, and, when a card selector is given, one row per matching card with
``item = 1, 2, ...`` in document order carrying the card fields.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlight.functions.markup import Field, Select, find_all, parse
from ledgerlight.session import ship_package

#: Characters of pages, plus so many for each row found, after which a task emits its rows.
BLOCK_BYTES, ROW_BYTES = 1 << 20, 500


def extract(pages: DataFrame, html_col: str, keep: Sequence[str],
            page_fields: Mapping[str, Field],
            card: Select | None = None,
            card_fields: Mapping[str, Field] | None = None,
            parse_tasks: int | None = None) -> DataFrame:
    """Parse every page once and return page fields and card records.

    ``keep`` columns are copied to every output row. A field that is not on
    the page (or card) is NULL. Pages are parsed in the tasks that read them;
    ``parse_tasks`` deals them to that many tasks first.
    """
    ship_package(pages.sparkSession)
    card_fields = dict(card_fields or {})
    page_fields = dict(page_fields)
    names = list(page_fields) + [n for n in card_fields if n not in page_fields]
    schema = T.StructType(
        [pages.schema[c] for c in keep]
        + [T.StructField("item", T.IntegerType(), False)]
        + [T.StructField(n, T.StringType()) for n in names])
    keep = list(keep)

    def run(batches):
        for batch in batches:
            found: dict[str, list] = {n: [] for n in names}
            source, items, size = [], [], 0
            for i, html in enumerate(batch.column(len(keep))):
                text = html.as_py() or ""
                root = parse(text)
                emitted = [{n: f.read(root) for n, f in page_fields.items()}]
                if card is not None:
                    emitted += [{n: f.read(node) for n, f in card_fields.items()}
                                for node in find_all(root, card)]
                source += [i] * len(emitted)
                items += range(len(emitted))
                for n in names:
                    found[n] += [values.get(n) for values in emitted]
                size += len(text) + ROW_BYTES * len(emitted)
                if size >= BLOCK_BYTES or i == batch.num_rows - 1:
                    kept = [batch.column(c).take(pa.array(source)) for c in range(len(keep))]
                    yield pa.record_batch(
                        [*kept, pa.array(items, pa.int32()), *(pa.array(found[n], pa.string()) for n in names)],
                        names=[*keep, "item", *names])
                    found = {n: [] for n in names}
                    source, items, size = [], [], 0

    pages = pages.select(*keep, html_col)
    if parse_tasks:
        pages = pages.repartition(parse_tasks)
    return pages.mapInArrow(run, schema)


def latest_per_key(rows: DataFrame, key: str, time_col: str, id_col: str) -> DataFrame:
    """The ``id_col`` of the row with the latest ``time_col`` (ties: highest
    id) for each ``key``. Reads only the three small columns."""
    return (rows.groupBy(key)
            .agg(F.max_by(id_col, F.struct(time_col, id_col)).alias(id_col)))
