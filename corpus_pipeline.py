"""From raw documents to token ids, in stages that can each be written and read again.

Every stage takes the session, the documents its predecessor kept and the
folder with the other tables. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.llm.benchmark_leaks import find_leaks
from ledgerlight.llm.bpe import encode
from ledgerlight.llm.pretokens import default_tokenizer
from ledgerlight.llm.shingle_join import shingle_components
from ledgerlight.llm.site_lines import drop_site_lines
from ledgerlight.llm.toxicity import fit_toxicity, toxicity
from ledgerlight.session import fresh_dir
from ledgerlight.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below 0.7, by a model of all labelled ones."""
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity("text", model) < 0.7)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that much of their source repeats."""
    spare = "dropped_lines" + "_" * max(map(len, docs.columns))
    kept = drop_site_lines(docs, "source", dropped_col=spare)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, and all others."""
    later = shingle_components(docs).where("id <> component_id").select(F.col("id").alias("doc_id"))
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark")).select(F.col("id").alias("doc_id")).distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian unsigned 32-bit integers) and ``n_tokens``."""
    return encode(docs, default_tokenizer()).select(
        F.col("id").alias("doc_id"), "ids", (F.length("ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the shared folder and read again."""
    docs, folder = read_table(spark, data_dir, "documents"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
