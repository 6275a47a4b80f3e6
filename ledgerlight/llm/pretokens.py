"""Byte-level BPE text in units that repeat, so that each is tokenised once.

A byte-level tokenizer never merges across the start of a run of white space.
A text is therefore cut there, and the units' ids, joined, are the text's ids.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

from ledgerlight.llm.merges import PRETOKEN, Vocabulary

#: White space as the tokenizer's split pattern understands it.
SPACE = "\t-\r \x85\xa0  -     　"
_UNITS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
_RUN = re.compile(f" (?=[{SPACE}])")
_SPACES = frozenset(re.findall(f"[{SPACE}]", "".join(map(chr, range(0x3001)))))
#: Units kept at a time, and the longest that is kept.
KEPT, LONGEST = 500_000, 64


def default_tokenizer() -> str:
    """Path of the byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def units(text: str) -> list[str]:
    """The text cut before each run of white space."""
    if _RUN.search(text):
        return _UNITS.findall(text)
    first, *rest = text.split(" ")
    return [first, *[" " + word for word in rest]] if first else [" " + word for word in rest]


class UnitIds(dict):
    """Each unit's ids as little-endian 32-bit integers, worked out at its first use.

    ``encode`` takes a list of units and returns the ids of each in that form.
    """

    def __init__(self, encode):
        self.encode = encode

    def texts(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        cut = [units(text) for text in texts]
        found = [list(map(self.get, part)) for part in cut]
        new = list({unit for part, ids in zip(cut, found) if None in ids for unit, own in zip(part, ids) if own is None})
        fresh = dict(zip(new, self.encode(new)))
        joined = [b"".join([fresh[unit] if own is None else own for unit, own in zip(part, ids)] if None in ids else ids)
                  for part, ids in zip(cut, found)]
        if len(self) + len(new) > KEPT:
            # Units of the latest texts are the likeliest to come again.
            self.clear()
            self.update((unit, own) for part, ids in zip(cut, found) for unit, own in zip(part, ids)
                        if own is not None and len(unit) <= LONGEST)
        self.update((unit, ids) for unit, ids in fresh.items() if len(unit) <= LONGEST)
        return joined


def load_tokenizer(path: str):
    """The library's tokenizer with truncation and padding off; Spark's tasks are the threads."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def fast_encoder(path: str, special: bool = True):
    """A function that gives the library's ids of a text, several times faster where that is possible.

    If merging a token's bytes always gives the token, the order of merges alone
    decides how a text is cut, and tiktoken's merging loop finds the same ids.
    Otherwise the library does the work. Without ``special``, the strings of added
    tokens are plain text.
    """
    vocabulary = Vocabulary(path)
    if not all(map(vocabulary.reached, vocabulary.bytes)):
        tokenizer = load_tokenizer(path)
        tokenizer.encode_special_tokens = not special
        return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
    from tiktoken import Encoding

    order = sorted(vocabulary.bytes, key=lambda i: vocabulary.ranks.get(vocabulary.parts.get(i), -1))
    added = vocabulary.added if special else {}
    ids = np.array([*order, *added.values()], "<u4")
    merger = Encoding("merges", pat_str=PRETOKEN, mergeable_ranks={vocabulary.bytes[i]: k for k, i in enumerate(order)},
                      special_tokens={text: len(order) + k for k, text in enumerate(added)})
    allowed = set(added)
    return lambda text: ids[merger.encode_to_numpy(text, allowed_special=allowed, disallowed_special=())]


@lru_cache(maxsize=2)
def library_ids(path: str) -> UnitIds:
    """Ids by the tokenizers library, kept for as long as the Python process lives.

    Units that begin with white space and end without it are encoded as one
    text, as they would stand in a document, and the ids are cut by the bytes
    they stand for: a call for each unit costs more than its ids.
    """
    ids_of, vocabulary = fast_encoder(path), Vocabulary(path)
    n_bytes = np.zeros(max([*vocabulary.bytes, *vocabulary.added.values()]) + 1, np.int64)
    for i, data in [*vocabulary.bytes.items(), *((i, text.encode()) for text, i in vocabulary.added.items())]:
        n_bytes[i] = len(data)

    def encode(new: list[str]) -> list[bytes]:
        inner = [unit for unit in new if unit and unit[0] in _SPACES and unit[-1] not in _SPACES]
        ids = ids_of("".join(inner))
        ends = np.cumsum([len(unit.encode()) for unit in inner])
        cuts = [0, *(4 * np.searchsorted(np.cumsum(n_bytes[ids]), ends, "right")).tolist()]
        data = ids.tobytes()
        known = dict(zip(inner, [data[a:b] for a, b in zip(cuts, cuts[1:])]))
        return [known[unit] if unit in known else ids_of(unit).tobytes() for unit in new]

    return UnitIds(encode)
