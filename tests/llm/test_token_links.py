"""Links between the tokens of two tokenizers against a plain computation, on texts that the test makes up."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor

from ledgerlight.llm import token_links as module
from ledgerlight.llm.merges import byte_letters
from ledgerlight.llm.pretokens import default_tokenizer, load_tokenizer
from ledgerlight.llm.token_links import document_token_links

PARTS = ["the", " the", "ing", "don't", " ", "  ", "\n", "\t\n ", "\x1c", "\r\n", "\xa0", "　", "é", "é", "世界", "😀",
         "42", "aaaa", "!!", ".,", "<|endoftext|>", "<s>", "<0x41>", "unbelievably", " hyperbolic", "x" * 40]


def texts() -> list[str | None]:
    rng = random.Random(6)
    made = ["".join(rng.choices(PARTS, k=rng.randint(0, 25))) for _ in range(200)]
    return [None, "", " ", "lower ▁ block", "▁", *made, made[0], made[0], "the aaaa " * 30_000, "nospaces" * 9_000]


def plain(rows):
    """Every figure by its definition: all pairs of tokens whose bytes overlap."""
    letters = byte_letters()
    a_tool = load_tokenizer(default_tokenizer())
    a_tool.encode_special_tokens = True
    b_tool = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def b_bytes(i):
        piece = b_tool.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_tool.is_byte(i) else piece.replace("▁", " ").encode()
    linked, figures = {}, {}
    for i, text in rows:
        found = []
        for ids, own in ((a_tool.encode(" " + text, add_special_tokens=False).ids if text else [],
                          lambda k: bytes(letters[c] for c in a_tool.id_to_token(k))),
                         (b_tool.encode(text) if text else [], b_bytes)):
            data, spans = b"", []
            for k in ids:
                spans.append((len(data), len(data) + len(own(k)), k))
                data += own(k)
            found.append(spans if data == (" " + (text or "")).encode() else None)
        if None in found:
            figures[i], linked[i] = (0, 0, 0, 0, ""), []
            continue
        a, b = found
        links, first = [], 0
        for start, end, k in a:
            while b[first][1] <= start:
                first += 1
            at = first
            while at < len(b) and b[at][0] < end:
                links.append((k, b[at][2]))
                at += 1
        ends = sorted({end for _, end, _ in a} & {end for _, end, _ in b})
        groups, at = [], [0, 0]
        for end in ends:
            sides = []
            for s, spans in enumerate((a, b)):
                to = at[s]
                while to < len(spans) and spans[to][1] <= end:
                    to += 1
                sides.append(",".join(str(k) for _, _, k in spans[at[s]:to]))
                at[s] = to
            groups.append("|".join(sides))
        figures[i] = (len(a), len(b), len(groups), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest())
        linked[i] = links
    count = Counter(pair for links in linked.values() for pair in set(links))
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    return {i: (*figures[i][:4], sum(count[p] == best[p[0]] for p in links), sum(count[p] for p in links), figures[i][4])
            for i, links in linked.items()}


@pytest.mark.parametrize("blocks, slice_records", [(3, module.SLICE_RECORDS), (20, 50)])
def test_links(spark, tmp_path, monkeypatch, blocks, slice_records):
    monkeypatch.setattr(module, "SLICE_RECORDS", slice_records)
    rows = [(i * 3 - 9, text) for i, text in enumerate(texts())]
    table = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, block int").repartition(blocks)
    table.write.parquet(str(tmp_path / "documents.parquet"))
    got = document_token_links(spark, str(tmp_path)).collect()
    want = plain(rows)
    assert len(got) == len(want)
    assert {r.doc_id: tuple(r[1:]) for r in got} == want


def test_null_and_repeated_ids_and_no_rows(spark, tmp_path):
    table = spark.createDataFrame([(None, "one"), (1, "one"), (1, "two words")], "doc_id long, text string")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    got = document_token_links(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.n_a) for r in got) == [(0, 1), (1, 1), (1, 2)]
    table.where("false").write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert document_token_links(spark, str(tmp_path / "none")).count() == 0
