"""Secrets in texts, told apart by who else has them.

Patterns find candidates. Each value is counted over the whole corpus by the
repositories and owners that hold it: what many owners share is a copied
example, what one owner has looks like a live credential. Strings that merely
look random count as secrets only in the second case.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlight.session import fresh_dir
from ledgerlight.sources.tables import read_table

#: Kind, pattern, the group that holds the value, and the value's least length.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "random": (r"(?<![A-Za-z0-9])(?=[a-z0-9]*[A-Z])(?=[A-Z0-9]*[a-z])(?=[A-Za-z]*[0-9])[A-Za-z0-9]{24,}", 0, 24),
}
#: Kinds that are secrets whoever has them.
CERTAIN = ("assign", "access", "hex")


def _found(kind: str) -> Column:
    """Every match of a kind: the length of the text before it, its own, and its value."""
    pattern, group, _ = PATTERNS[kind]
    regex = F.lit(pattern)
    gaps = F.transform(F.split("text", pattern, -1), F.length)
    matches = F.regexp_extract_all("text", regex, F.lit(0))
    return F.transform(
        F.arrays_zip(F.slice(gaps, F.lit(1), F.size(matches)).alias("gap"), matches.alias("whole"),
                     F.regexp_extract_all("text", regex, F.lit(group)).alias("value")),
        lambda m: F.struct(F.lit(kind).alias("kind"), m["gap"].alias("gap"), F.length(m["whole"]).alias("length"),
                           m["value"].alias("value")))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of spans that are sorted by start, then kind."""
    return F.coalesce(F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","), F.lit(""))


def scan_secrets(docs: DataFrame, repository_col: str, owner_col: str, id_col: str = "doc_id",
                 text_col: str = "text", max_owners: int = 1) -> DataFrame:
    """One row for each input row: ``id``, its ``spans``, and ``certain`` (those of certain kinds).

    A span has ``start``, ``rank``, ``kind``, ``end`` (code points, end
    exclusive), ``repositories`` and ``owners`` that hold its value, and
    ``live``: at most ``max_owners`` owners have it. A random-looking string is
    a span only if it is live. Null texts and texts without secrets have empty
    lists; a value whose owners are all null has no owners and is live.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "secrets")
    rows = docs.select(F.col(id_col).alias("id"), F.col(repository_col).cast("string").alias("repository"),
                       F.col(owner_col).cast("string").alias("owner"), F.col(text_col).alias("text"),
                       F.monotonically_increasing_id().alias("row"))
    any_kind = reduce(Column.__or__, (F.col("text").rlike(pattern) for pattern, *_ in PATTERNS.values()))
    # The scan is written once: texts are read a single time and row numbers stay as they are.
    rows.select("id", "repository", "owner", "row", F.when(
        any_kind, F.concat(*map(_found, PATTERNS))).alias("found")).write.parquet(path)
    rows = spark.read.parquet(path)

    each = rows.select("row", "repository", "owner", F.posexplode("found").alias("at", "m")).select(
        "row", "repository", "owner", "at", "m.*")
    before = Window.partitionBy("row", "kind").orderBy("at")
    least = F.create_map(*[F.lit(x) for kind, (*_, n) in PATTERNS.items() for x in (kind, n)])
    rank = F.create_map(*[F.lit(x) for k, kind in enumerate(PATTERNS) for x in (kind, k)])
    each = (each.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(before))
            .where(F.length("value") >= least[F.col("kind")])
            .select("row", "repository", "owner", F.sha2("value", 256).alias("value"), "kind",
                    rank[F.col("kind")].alias("rank"), (F.col("end") - F.col("length")).alias("start"), "end"))
    held = (each.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
            .groupBy("value", "owner").agg(F.count("repository").alias("repositories"))
            .groupBy("value").agg(F.sum("repositories").alias("repositories"), F.count("owner").alias("owners")))
    spans = (each.join(held, "value").withColumn("live", F.col("owners") <= max_owners)
             .where(F.col("kind").isin(*CERTAIN) | F.col("live"))
             .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
                 "start", "rank", "kind", "end", "repositories", "owners", "live"))).alias("spans")))
    none = F.from_json(F.lit("[]"), spans.schema["spans"].dataType)
    return (rows.select("id", "row").join(spans, "row", "left")
            .select("id", F.coalesce("spans", none).alias("spans"))
            .withColumn("certain", F.filter("spans", lambda s: s["kind"].isin(*CERTAIN))))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts, places, and how many look live or are copied.

    A document stands for a repository and its source for the owner.
    """
    found = scan_secrets(read_table(spark, data_dir, "documents"), "doc_id", "source")

    def count(test) -> Column:
        return F.size(F.filter("spans", test)).cast("long")

    def of(kind: str) -> Column:
        return count(lambda s: s["kind"] == kind)

    return found.select(
        F.col("id").alias("doc_id"), *[of(kind).alias(f"n_{kind}") for kind in CERTAIN],
        F.sha2(_listed(F.col("certain")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"), count(lambda s: ~s["live"]).alias("n_copied"))
