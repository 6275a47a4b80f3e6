"""Byte-level BPE vocabularies: their merges, and which tokens may stand side by side."""

from __future__ import annotations

import json

#: How byte-level vocabularies cut a text before merging.
PRETOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[str, int]:
    """The printable character that a byte-level vocabulary writes for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


#: Answers that are kept at a time.
KEPT_PAIRS = 500_000


class Follows(dict):
    """Whether token ``b`` may stand after token ``a``, by the key ``a << 32 | b``."""

    def __init__(self, ranks: dict[tuple[int, int], int], parts: dict[int, tuple[int, int]]):
        self.ranks, self.parts = ranks, parts

    def edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that were at this side of ``token`` while it was built, and the merge that ended each."""
        found, end = [], float("inf")
        while True:
            found.append((token, end))
            if token not in self.parts:
                return found
            end = self.ranks[self.parts[token]]
            token = self.parts[token][side]

    def apart(self, a: int, b: int, before: float = float("inf")) -> bool:
        """True unless a merge across the border comes first; of equal merges the left one does."""
        left = self.edge(b, 0)
        for x, x_end in self.edge(a, 1):
            for y, y_end in left:
                rank = self.ranks.get((x, y))
                if rank is not None and rank < before and rank < x_end and rank <= y_end:
                    return False
        return True

    def __missing__(self, key: int) -> bool:
        if len(self) >= KEPT_PAIRS:
            self.clear()
        self[key] = found = self.apart(key >> 32, key & 0xFFFFFFFF)
        return found


class Vocabulary:
    """A byte-level BPE tokenizer file: tokens, added tokens, merges in order, and what each token is made of."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.ids, letters = spec["model"]["vocab"], byte_letters()
        self.added = {item["content"]: item["id"] for item in spec["added_tokens"]}
        self.bytes = {i: bytes(letters[c] for c in word) for word, i in self.ids.items() if word not in self.added}
        self.ranks, self.parts = {}, {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            pair, whole = (self.ids[a], self.ids[b]), self.ids[a + b]
            if whole in self.parts:
                raise ValueError(f"two merges make token {whole}; its encoding is not unique")
            self.ranks[pair], self.parts[whole] = rank, pair
        self.follows = Follows(self.ranks, self.parts)

    def reached(self, token: int) -> bool:
        """Whether merging the token's bytes gives the token."""
        return token not in self.parts or self.follows.apart(*self.parts[token], before=self.ranks[self.parts[token]])
