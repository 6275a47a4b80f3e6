"""Following "next page" links through a stored crawl.

Each stored page has at most one next link, so the pages reachable from a
start page form one chain. The walk runs for all starts at once, in two
phases:

* A hop table gives every page with a stored next page the next ``hop``
  pages of its chain (fewer where the chain ends). It is built by pointer
  doubling: a page's first 2m pages are its first m pages followed by the
  first m pages of the m-th one, so ``log2(hop)`` self-joins build it.
* The frontier (one row per start still walking) joins the hop table once
  per round and so advances ``hop`` pages per round. Within a hop the walk is
  cut exactly at the first page already in the chain, so cycles end the
  chain as they would one step at a time.

A chain of L pages takes ``ceil(L / hop) + log2(hop)`` rounds instead of L.
The hop table is checkpointed once; each round joins it to the frontier by
url. Rounds stay in memory (spilling to disk) and are
checkpointed to the shared folder every few rounds, so a lost executor costs
at most those rounds.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.session import ensure_checkpoint_dir


def hop_table(steps: DataFrame, hop: int) -> DataFrame:
    """(url, hop): up to ``hop`` next pages of each page that has one, in order."""
    table = steps.select("url", F.array("next_url").alias("hop"))
    width = 1
    while width < hop:
        a, b = table.alias("a"), table.alias("b")
        joined = a.join(b, F.element_at(F.col("a.hop"), -1) == F.col("b.url"), "left")
        longer = F.when((F.size("a.hop") == width) & F.col("b.hop").isNotNull(),
                        F.concat(F.col("a.hop"), F.col("b.hop"))).otherwise(F.col("a.hop"))
        table = (joined.select(F.col("a.url").alias("url"), longer.alias("hop"))
                 .checkpoint())
        width *= 2
    return table if width > 1 else table.checkpoint()


def _advance(hops, seen):
    """How many leading pages of ``hops`` extend a chain that has visited
    ``seen``: up to, not including, the first page already visited."""
    repeat = F.transform(hops, lambda x, i: F.array_contains(seen, x)
                         | (F.array_position(F.slice(hops, F.lit(1), i), x) > 0))
    first = F.array_position(repeat, True)
    return F.when(first == 0, F.size(hops)).otherwise(first - 1).cast("int")


def follow_chains(starts: DataFrame, edges: DataFrame, stored: DataFrame,
                  max_pages: int | None = None, hop: int = 16,
                  checkpoint_every: int = 4) -> DataFrame:
    """Walk next links from each start page.

    ``starts`` has ``start_url``; ``edges`` has ``url, next_url`` (one row per
    url); ``stored`` has ``url`` of every page that exists. Returns
    ``start_url, page_no, url`` with ``page_no`` from 1. A start that is not
    stored gives no rows; a chain stops at a page without a next link, at a
    next page that is not stored, or at a page already in the chain.
    """
    spark = starts.sparkSession
    ensure_checkpoint_dir(spark)
    present = stored.select("url").distinct()
    steps = edges.join(present.withColumnRenamed("url", "next_url"), "next_url", "left_semi")
    hops = hop_table(steps.select("url", "next_url"), hop)
    frontier = (starts.select("start_url").distinct()
                .join(present.withColumnRenamed("url", "start_url"), "start_url", "left_semi")
                .select("start_url", F.lit(1).alias("page_no"), F.col("start_url").alias("url"),
                        F.array(F.col("start_url")).alias("seen"))
                .persist(StorageLevel.MEMORY_AND_DISK))
    held = [frontier]
    pages = [frontier.select("start_url", "page_no", "url")]
    rounds = 0
    while (max_pages is None or pages_walked(rounds, hop) < max_pages) and frontier.count():
        rounds += 1
        step = (frontier.join(hops, "url")
                .select("start_url", "page_no", "seen", "hop",
                        _advance(F.col("hop"), F.col("seen")).alias("take")))
        step = (step.checkpoint() if rounds % checkpoint_every == 0
                else step.persist(StorageLevel.MEMORY_AND_DISK))
        held.append(step)
        taken = step.select("start_url", "page_no",
                            F.posexplode(F.slice("hop", F.lit(1), F.col("take"))))
        pages.append(taken.select("start_url", (F.col("page_no") + F.col("pos") + 1).alias("page_no"),
                                  F.col("col").alias("url")))
        frontier = (step.filter(F.col("take") == hop)
                    .select("start_url", (F.col("page_no") + hop).alias("page_no"),
                            F.element_at("hop", -1).alias("url"),
                            F.concat("seen", F.col("hop")).alias("seen")))
    walked = _union(pages)
    if max_pages is not None:
        walked = walked.filter(F.col("page_no") <= max_pages)
    result = walked.checkpoint()
    for df in held:
        df.unpersist()
    return result


def pages_walked(rounds: int, hop: int) -> int:
    """The page number a chain has reached after ``rounds`` full hops."""
    return 1 + rounds * hop


def _union(parts: list[DataFrame]) -> DataFrame:
    cols = ["start_url", "page_no", "url"]
    out = parts[0].select(*cols)
    for p in parts[1:]:
        out = out.unionByName(p.select(*cols))
    return out
