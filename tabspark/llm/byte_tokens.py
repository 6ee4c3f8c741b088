"""Ids of a byte-level vocabulary (a .json file of the tokenizers library), several times faster than that library
gives them and equal: the same merges in the tiktoken library, with the same split pattern."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How byte-level vocabularies split a text into words before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# The faster library's split gives up on runs of about a million spaces.
LONG_RUN = re.compile(r"\s{10000}")


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted({*range(256)} - {*shown})
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteTokens:
    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split = spec["pre_tokenizer"]
        if split["type"] != "ByteLevel" or split["add_prefix_space"] or spec["normalizer"]:
            raise ValueError("only vocabularies with the usual byte-level split are handled")
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        of = byte_characters()
        ranks = {bytes(map(of.__getitem__, token)): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        self.library = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks,
                                         special_tokens=special)
        self.lengths = np.zeros(self.library.n_vocab, np.int64)
        self.lengths[[*ranks.values()]] = [*map(len, ranks)]

    def encode(self, text: str, specials: bool = False) -> np.ndarray:
        """``specials``: strings of special tokens inside the text become these tokens."""
        if LONG_RUN.search(text):
            slow = Tokenizer.from_file(self.path)
            slow.encode_special_tokens = not specials
            return np.array(slow.encode(text, add_special_tokens=False).ids, np.int32)
        return self.library.encode_to_numpy(text, allowed_special="all" if specials else set(),
                                            disallowed_special=()).astype(np.int32)


@lru_cache(maxsize=2)
def byte_tokens(path: str) -> ByteTokens:
    """One encoder per worker and file, so that it outlives a task."""
    return ByteTokens(path)
