"""The byte-level tokenizer that the corpus operators share."""

from __future__ import annotations

import base64
import json
import os
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_WHITE_SPACE = re.compile(r"\s++")
LONGEST_BLANK = 100_000  # characters of white space in a row that the fast tokenizer surely reads


def _has_long_blank(text: str) -> bool:
    return len(text) > LONGEST_BLANK and any(m.end() - m.start() > LONGEST_BLANK for m in _WHITE_SPACE.finditer(text))


class ByteTokenizer:
    """The tokenizer of ``byte_bpe_50k.json``, read from its rank file of the same vocabulary: same ids, six times as fast.

    The fast one fails on about a million characters of white space in a row; texts that come near go to the slower one.
    """

    def __init__(self, folder: str):
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
        self.file = os.path.join(folder, "byte_bpe_50k.json")
        with open(self.file, encoding="utf-8") as file:
            special = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
        self.fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens=special)
        self.patient: dict[bool, Tokenizer] = {}

    def with_special(self, text: str) -> list[int]:
        """Ids of a text in which the names of special tokens mean these tokens."""
        return self._slow(text, plain=False) if _has_long_blank(text) else self.fast.encode(text, allowed_special="all")

    def plain(self, text: str) -> list[int]:
        """Ids of a text in which the names of special tokens are ordinary words."""
        return self._slow(text, plain=True) if _has_long_blank(text) else self.fast.encode_ordinary(text)

    def _slow(self, text: str, plain: bool) -> list[int]:
        if plain not in self.patient:
            self.patient[plain] = Tokenizer.from_file(self.file)
            self.patient[plain].encode_special_tokens = plain
        return self.patient[plain].encode(text, add_special_tokens=False).ids

    def sizes(self) -> np.ndarray:
        """How many bytes each id of ordinary text stands for."""
        sizes = np.zeros(max(self.ranks.values()) + 1, np.int64)
        for token, rank in self.ranks.items():
            sizes[rank] = len(token)
        return sizes
