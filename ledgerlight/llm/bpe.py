"""Byte-pair encoding by dynamic programming over prefixes, and its inverse.

The encoding of a string's prefix is unique, so one last token for each prefix
describes all of them. An automaton over the vocabulary finds the tokens that
end at a position; the right one is the token that can follow the last token of
the prefix before it. Following the last tokens backwards gives the ids.
"""

from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.llm.merges import PRETOKEN, Vocabulary
from ledgerlight.llm.pretokens import UnitIds, default_tokenizer
from ledgerlight.sources.tables import read_table


class PrefixBpe:
    """Encoder and decoder for a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        import ahocorasick
        import regex

        vocabulary = Vocabulary(path)
        self.bytes, self.added, self.follows = vocabulary.bytes, vocabulary.added, vocabulary.follows
        self.automaton = ahocorasick.Automaton()
        for i, word in self.bytes.items():
            if vocabulary.reached(i):
                self.automaton.add_word(word.decode("latin-1"), (len(word), i))
        self.automaton.make_automaton()
        self.bytes |= {i: text.encode() for text, i in self.added.items()}
        special = "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True)))
        self.special = regex.compile(f"({special})") if special else None
        self.pretokens = regex.compile(PRETOKEN)

    def encode_pretoken(self, pretoken: str) -> list[int]:
        data = pretoken.encode().decode("latin-1")
        last: list[tuple[int, int] | None] = [None] * (len(data) + 1)
        follows = self.follows
        for end, found in self.automaton.iter(data):
            if last[end + 1] is None:
                start = end + 1 - found[0]
                before = last[start]
                if not start or before and follows[before[1] << 32 | found[1]]:
                    last[end + 1] = found
        ids, at = [], len(data)
        while at:
            length, token = last[at]
            ids.append(token)
            at -= length
        return ids[::-1]

    def encode(self, text: str) -> list[int]:
        ids = []
        for part in self.special.split(text) if self.special else [text]:
            if part in self.added:
                ids.append(self.added[part])
            else:
                for pretoken in self.pretokens.findall(part):
                    ids += self.encode_pretoken(pretoken)
        return ids

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def prefix_bpe(path: str) -> tuple[PrefixBpe, UnitIds]:
    """The codec and the ids it found so far, kept for as long as the Python process lives."""
    codec = PrefixBpe(path)
    return codec, UnitIds(lambda units: [np.array(codec.encode(unit), "<u4").tobytes() for unit in units])


def _encoded(batches, path: str):
    _, known = prefix_bpe(path)
    for batch in batches:
        for start in range(0, batch.num_rows, 64):
            part = batch.slice(start, 64)
            ids = known.texts([text or "" for text in part.column(1).to_pylist()])
            yield pa.record_batch([part.column(0), pa.array(ids, pa.binary())], names=["id", "ids"])


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``ids`` (little-endian unsigned 32-bit integers) of every row.

    The strings of special tokens inside a text become those tokens, and none
    are added. A null text is encoded as an empty one. Null and repeated ids
    are kept: each row gives one row. A vocabulary in which two merges make one
    token is refused with an error.
    """
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(partial(_encoded, path=tokenizer),
                        f"id {docs.schema[id_col].dataType.simpleString()}, ids binary"))


def _round_trips(batches, path: str):
    codec, _ = prefix_bpe(path)
    for batch in _encoded(batches, path):
        texts = [codec.decode(np.frombuffer(ids, "<u4").tolist()) for ids in batch.column(1).to_pylist()]
        yield batch.append_column("decoded", pa.array(texts, pa.string()))


def round_trip(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``ids`` as from ``encode``, and the text that they decode to, in one step."""
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(partial(_round_trips, path=tokenizer),
                        f"id {docs.schema[id_col].dataType.simpleString()}, ids binary, decoded string"))


def decode(ids: F.Column | str, tokenizer: str) -> F.Column:
    """The text of a column of encoded ids, special tokens included; null stays null."""
    @F.pandas_udf("string")
    def text(column: pd.Series) -> pd.Series:
        codec, _ = prefix_bpe(tokenizer)
        return column.map(lambda data: codec.decode(np.frombuffer(data, "<u4").tolist()), na_action="ignore")

    return text(ids)


def document_bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text that decoding them gives back."""
    coded = round_trip(read_table(spark, data_dir, "documents"), tokenizer or default_tokenizer())
    return coded.select(F.col("id").alias("doc_id"), (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
