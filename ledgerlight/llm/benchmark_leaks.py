"""Benchmark passages inside documents.

A window as long as a benchmark item slides to every place where a document
shares a five-word sequence with an item, or all words of a shorter item; no
other place can reach the similarity asked for. Windows and items get 64-bit SimHash fingerprints of
their words. Fingerprints are cut into blocks that are wide enough to differ
between unlike texts. Close fingerprints have a block in which few bits differ,
so an item is listed under all values that close to its own, and an equality
join finds every window within the distance. Weighted shingle similarity then
decides.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.session import ensure_checkpoint_dir
from ledgerlight.sources.tables import read_table

SHINGLE = 5


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def _shingle_count(size: Column) -> Column:
    return F.greatest(size - (SHINGLE - 1), F.lit(1))


def _shingles(words: Column) -> Column:
    """A hash for each run of five words; shorter texts have one for all of them."""
    return F.transform(F.sequence(F.lit(1), _shingle_count(F.size(words))), lambda at: F.xxhash64(F.slice(words, at, SHINGLE)))


def _runs(words: Column, length: int) -> Column:
    """Place (from 0) and hash of each run of ``length`` words; shorter texts have none."""
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length))
    return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda at: F.struct(
        at.alias("pos"), F.xxhash64(F.slice(words, at + 1, length)).alias("shingle")))


def _weighted(texts: DataFrame) -> DataFrame:
    """``key`` and ``shingles``, numbered by occurrence: set operations on these respect how often each occurs."""
    times = (texts.select("key", F.explode(_shingles(F.col("words"))).alias("shingle"))
             .groupBy("key", "shingle").agg(F.count(F.lit(1)).cast("int").alias("times")))
    numbered = F.transform(F.sequence(F.lit(1), F.col("times")), lambda k: F.xxhash64("shingle", k))
    return times.groupBy("key").agg(F.flatten(F.collect_list(numbered)).alias("shingles"))


def _fingerprints(texts: DataFrame) -> DataFrame:
    """``words`` (distinct) and their ``print``, the SimHash of single words by frequency."""
    one = texts.select(F.xxhash64("words").alias("key"), "words").dropDuplicates(["key"])
    votes = [F.sum(F.shiftright("h", bit).bitwiseAND(1) * 2 - 1).alias(f"b{bit}") for bit in range(64)]
    bits = [F.when(F.col(f"b{bit}") > 0, F.shiftleft(F.lit(1).cast("long"), bit)).otherwise(F.lit(0).cast("long"))
            for bit in range(64)]
    return (one.select("key", F.explode("words").alias("word")).select("key", F.xxhash64("word").alias("h"))
            .groupBy("key").agg(*votes).select("key", reduce(Column.bitwiseOR, bits).alias("print")).join(one, "key"))


def index_shape(radius: int) -> tuple[int, int]:
    """Into how many blocks to cut fingerprints, and how many bits may differ in the closest block of two within ``radius``."""
    blocks = max(4, radius // 4 + 1)
    return blocks, radius // blocks


def _blocks(prints: DataFrame, blocks: int, apart: int = 0) -> DataFrame:
    """The fingerprints' blocks: ``no`` and ``bits``, once for every value at most ``apart`` bits away."""
    edges = [round(64 * k / blocks) for k in range(blocks + 1)]
    width = max(b - a for a, b in zip(edges, edges[1:]))
    changes = [sum(1 << bit for bit in some) for n in range(apart + 1) for some in combinations(range(width), n)]
    cut = F.array(*[F.struct(F.lit(k).alias("no"), F.shiftrightunsigned("print", a).bitwiseAND((1 << (b - a)) - 1).alias("own"))
                    for k, (a, b) in enumerate(zip(edges, edges[1:]))])
    return (prints.select("*", F.inline(cut))
            .select("*", F.explode(F.lit(changes)).alias("change"))
            .withColumn("bits", F.col("own").bitwiseXOR(F.col("change"))).drop("own", "change"))


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text", similarity: float = 0.8,
               radius: int = 15, broadcast_rows: int = 2_000_000) -> DataFrame:
    """``id``, ``item_id``, ``start`` (word, from 0), ``n_words`` and ``similarity`` of each leaked item.

    Words are compared without case and punctuation. A document that holds an
    item several times has one row for the best place, the first of equal ones.
    Null and wordless texts match nothing, and neither do rows without an id.
    Items' shingles are broadcast if there are at most ``broadcast_rows``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    items = (items.select(F.col(item_id_col).alias("item_id"), _words(F.col(item_text_col)).alias("words"))
             .where("item_id IS NOT NULL AND size(words) > 0"))
    places = (items.select(F.size("words").alias("n"), F.posexplode(_shingles(F.col("words"))).alias("at", "shingle"))
              .distinct())
    # An item of fewer words than a shingle has one hash of them all, so documents need runs of its length too.
    lengths = [row["n"] for row in places.where(F.col("n") < SHINGLE).select("n").distinct().collect()] + [SHINGLE]
    if places.limit(broadcast_rows + 1).count() <= broadcast_rows:
        places = F.broadcast(places)
    docs = (docs.select(F.col(id_col).alias("id"), _words(F.col(text_col)).alias("doc_words"))
            .where("id IS NOT NULL AND size(doc_words) > 0"))
    start = F.greatest(F.lit(0), F.least(F.col("pos") - F.col("at"), F.size("doc_words") - F.col("n")))
    windows = (docs.select("id", "doc_words", F.inline(F.concat(*[_runs(F.col("doc_words"), n) for n in lengths])))
               .join(places, "shingle").withColumn("start", start)
               .select("id", "start", "n", F.slice("doc_words", F.col("start") + 1, F.col("n")).alias("words"))
               .dropDuplicates(["id", "start", "n"])
               # A shorter document is a window as a whole, if it has enough shingles for the similarity.
               .where(_shingle_count(F.size("words")) / _shingle_count(F.col("n")) >= similarity)
               .select("id", "start", "n", "words", F.xxhash64("words").alias("key")).checkpoint())

    blocks, apart = index_shape(radius)
    left = _fingerprints(windows).select("key", "words", "print")
    # The length of the item that a window was made for, which a shorter document does not have.
    sizes = windows.select("key", "n").distinct()
    right = _fingerprints(items).select(F.col("key").alias("item_key"), F.col("words").alias("item_words"),
                                        "print", F.size("words").alias("n"))
    # Merged, since the listed values take far more memory in a broadcast than Spark expects.
    near = (_blocks(left.join(sizes, "key").select("key", "n", "print"), blocks).alias("a")
            .join(_blocks(right.select("item_key", "n", "print"), blocks, apart).hint("merge").alias("b"), ["n", "no", "bits"])
            .where(F.bit_count(F.col("a.print").bitwiseXOR(F.col("b.print"))) <= radius)
            .select("key", "item_key").distinct())
    item_shingles = _weighted(right.select(F.col("item_key").alias("key"), F.col("item_words").alias("words"))).select(
        F.col("key").alias("item_key"), F.col("shingles").alias("item_shingles"))
    a, b = F.col("shingles"), F.col("item_shingles")
    alike = (near.join(_weighted(left), "key").join(item_shingles, "item_key")
             .select("key", "item_key", (F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))).alias("similarity"))
             .where(F.col("similarity") >= similarity))
    named = items.select("item_id", F.xxhash64("words").alias("item_key"))
    best = F.max_by(F.struct("start", "n"), F.struct("similarity", -F.col("start")))
    return (windows.select("id", "start", F.size("words").alias("n"), "key").join(alike, "key").join(named, "item_key")
            .groupBy("id", "item_id").agg(best.alias("at"), F.max("similarity").alias("similarity"))
            .select("id", "item_id", F.col("at.start").alias("start"), F.col("at.n").alias("n_words"), "similarity"))


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with its place and similarity."""
    found = find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")
