"""Toxic texts by compression distance.

Two zstandard dictionaries are made, one from words typical of toxic texts and
one from words of ordinary texts. Each word of a text is a window that is
compressed with both; it counts as toxic by how many bytes the toxic dictionary
saves. Other labelled texts calibrate how many such words, at which savings,
make a text toxic.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.llm.word_runs import LOWER
from ledgerlight.session import fresh_dir
from ledgerlight.sources.tables import read_table

_PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())
#: Both dictionaries end with this and every window starts with it: zstandard stores very short inputs as they are.
_CARRIER = bytes(range(48, 123))
#: Words whose savings a worker remembers.
_KNOWN = 200_000
#: Bytes saved that are counted apart.
_MARGINS = range(1, 8)


def _words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().translate(LOWER, _PUNCTUATION).split()


def _dictionary(words: list[bytes]) -> bytes:
    """The words at each of three alignments, as the compressor remembers every third position only."""
    padded = b"".join(b" " + word + b" " * (3 + -(len(word) + 1) % 3) for word in words)
    return b"".join(b" " * k + padded for k in range(3)) + _CARRIER


class _Margins(dict):
    """Bytes that the toxic dictionary saves on a word, beyond what the ordinary one does."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        import zstandard

        self.toxic, self.ordinary = (zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(
            data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for data in (toxic, ordinary))

    def __missing__(self, word: bytes) -> int:
        window = _CARRIER + b" " + word + b" "
        margin = len(self.ordinary.compress(window)) - len(self.toxic.compress(window))
        if len(word) <= 64:
            if len(self) >= _KNOWN:
                self.clear()
            self[word] = margin
        return margin


@lru_cache(maxsize=2)
def _margins(toxic: bytes, ordinary: bytes) -> _Margins:
    return _Margins(toxic, ordinary)


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries and calibration; without weights every text scores ``share``."""

    toxic: bytes = b""
    ordinary: bytes = b""
    weights: tuple[float, ...] = ()
    share: float = 0.0

    def features(self, text: str | None) -> list[float]:
        words = _words(text)
        margin = np.fromiter(map(_margins(self.toxic, self.ordinary).__getitem__, words), np.int64, len(words))
        return [*(math.log1p(np.count_nonzero(margin >= k)) for k in _MARGINS), math.log1p(len(words)), 1.0]

    def scores(self, texts: pa.Array) -> np.ndarray:
        if not self.weights:
            return np.full(len(texts), self.share, float)
        # One text at a time becomes a Python string.
        table = np.array([self.features(text.as_py()) for text in texts]).reshape(len(texts), len(self.weights))
        return _logistic(table @ np.array(self.weights))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _calibrated(table: np.ndarray, toxic: np.ndarray, ridge: float = 0.3) -> tuple[float, ...]:
    """Weights of a logistic regression, by Newton's method."""
    weights = np.zeros(table.shape[1])
    for _ in range(40):
        p = _logistic(table @ weights)
        slope = table.T @ (toxic - p) - ridge * weights
        weights += np.linalg.solve((table.T * (p * (1 - p))) @ table + ridge * np.eye(len(weights)), slope)
    return tuple(weights.tolist())


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", sample_rows: int = 8_000, toxic_words: int = 120,
                 ordinary_words: int = 1_200) -> ToxicityModel:
    """Learn from labelled documents; rows whose label or id is null teach nothing.

    At most ``sample_rows`` toxic and as many ordinary ones are used, picked by
    a hash of their ids. Half of them give the dictionaries' words, the others
    calibrate. A toxic word is one that toxic texts hold twenty times as often.
    If either kind of label is missing, the model scores every text alike.
    """
    spark = docs.sparkSession
    labels = labels.select(F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("toxic")).where(
        "id IS NOT NULL AND toxic IS NOT NULL")
    picked = [labels.where(kind).orderBy(F.xxhash64("id"), "id").limit(sample_rows) for kind in ("toxic", "NOT toxic")]
    path = fresh_dir(spark, "labelled")
    (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
     .join(F.broadcast(picked[0].unionByName(picked[1])), "id")
     .select("toxic", "text", (F.pmod(F.xxhash64("id", F.lit("half")), F.lit(2)) == 0).alias("for_words"))
     .write.parquet(path))
    sample = spark.read.parquet(path)
    counts = {(row["toxic"], row["for_words"]): row["count"] for row in sample.groupBy("toxic", "for_words").count().collect()}
    total = sum(counts.values())
    if len(counts) < 4:
        toxic = sum(n for (kind, _), n in counts.items() if kind)
        return ToxicityModel(share=toxic / total if total else 0.0)

    def distinct_words(batches):
        for batch in batches:
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = [word for word in set(_words(text)) if len(word) <= 64]
                yield pa.record_batch([pa.array([toxic] * len(words), pa.bool_()), pa.array(words, pa.binary())],
                                      names=["toxic", "word"])

    n_toxic, n_ordinary = counts[True, True], counts[False, True]
    words = (sample.where("for_words").select("toxic", "text").mapInArrow(distinct_words, "toxic boolean, word binary")
             .groupBy("word").agg(F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good"))
             .withColumn("ratio", F.col("bad") / n_toxic / ((F.col("good") + 1) / (n_ordinary + 1))))
    often = (F.col("bad") >= 3) & (F.col("good") * 20 * n_toxic <= F.col("bad") * n_ordinary) & (F.col("ratio") > 1)
    toxic = words.where(often).orderBy(F.desc(F.col("bad") * F.log("ratio")), "word").limit(toxic_words).collect()
    ordinary = words.where("ratio < 2 AND good > 0").orderBy(F.desc("good"), "word").limit(ordinary_words).collect()
    # What is near the end of a dictionary is the cheapest to refer to.
    model = ToxicityModel(*(_dictionary([bytes(row["word"]) for row in reversed(rows)]) for rows in (toxic, ordinary)))

    def measured(batches):
        for batch in batches:
            rows = [model.features(text) for text in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], names=["toxic", "features"])

    rows = sample.where("NOT for_words").select("toxic", "text").mapInArrow(
        measured, "toxic boolean, features array<double>").collect()
    weights = _calibrated(np.array([row["features"] for row in rows]), np.array([row["toxic"] for row in rows], float))
    return ToxicityModel(model.toxic, model.ordinary, weights, counts[True, False] / total)


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of whole texts; a null text scores like an empty one."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return score(text)


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Score every document; a third of the ids, by their checksum, is held out from learning."""
    def held_out() -> Column:
        return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1

    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), toxicity("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
