"""Token counts: the exact number of tokens of every prefix of a text.

For a byte-pair vocabulary with word ends, the tokens of a prefix are those of a shorter prefix
plus one last token: the one that the merge rules leave standing beside the token before it. A
dynamic programme over the prefixes of each word finds that last token and so stores the exact
count at every prefix. Counts of whole texts, cuts to a token budget and "does it fit" are then
sums and look-ups; nothing is encoded again for another limit.

Defined results: a NULL text counts as empty and has 0 tokens; special token strings inside a
text count as one token, as in the tokenizers library's default; no tokens are added, and texts
are never truncated. Positions are characters of the normalised text (composed, lower case).
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import normalizers

from tabspark.llm.rows import map_slices, texts, tokenizer_path, utf8_length
from tabspark.llm.wordtable import WordTable

# Character by character and by the library's own Unicode tables, which may be newer than Python's.
LOWER = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
SEPARATORS = re.compile("[\x1c-\x1f]")
END = "Ā"  # stands for the word end, beyond the 256 characters that stand for bytes


def _byte_characters() -> dict[str, str]:
    """The byte-level vocabulary's printable character of each byte -> chr(byte)."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): chr(b) for b in shown} | {chr(256 + i): chr(b) for i, b in enumerate(hidden)}


class PrefixCounter:
    """Counts tokens of every prefix under a tokenizers file (.json) with word-end BPE."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        suffix = spec["model"]["end_of_word_suffix"]
        to_byte = _byte_characters()

        def plain(piece: str) -> str:
            ends = piece.endswith(suffix)
            body = piece[: -len(suffix)] if ends else piece
            return "".join(to_byte[c] for c in body) + END * ends

        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.rank = {(plain(a), plain(b)): i for i, (a, b) in enumerate(merges)}
        self.halves: dict[str, tuple[str, str]] = {}
        for a, b in self.rank:  # a token is built by the first merge that yields it
            self.halves.setdefault(a + b, (a, b))
        self.longest = max(map(len, self.halves))
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        # The library's \\s is Unicode's White_Space; this module's has four control codes more.
        split = split.replace("[^\\s", "[^\\p{White_Space}")
        self.contractions = [x for x in split.split("|") if x.startswith("'")]
        self.word = regex.compile(split)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.special_at = re.compile("|".join(map(re.escape, self.special)) or "(?!)")
        self.fits: dict[tuple[str, str], bool] = {}
        self.edges: dict[tuple[str, int], list[tuple[str, int]]] = {}
        self.prefixes = WordTable(self._open)
        self.totals = WordTable(lambda word: self.word_counts(word, False)[0], 100_000)
        # White space never lies inside a word, so text between white space is counted once.
        self.chunks = WordTable(lambda chunk: sum(
            self.word_counts(w, False)[0] for w in self.word.findall(self.normalised(chunk))))

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The parts at one end of a token (0 left, 1 right), from the whole to one symbol, each
        with the rank of the merge that takes it up."""
        known = self.edges.get((token, side))
        if known is None:
            known, taken = [(token, len(self.rank))], token
            while taken in self.halves:
                rank = self.rank[self.halves[taken]]
                taken = self.halves[taken][side]
                known.append((taken, rank))
            self.edges[token, side] = known
        return known

    def stands(self, before: str, last: str) -> bool:
        """Whether merging leaves ``last`` apart from the token ``before`` it: no merge across
        their border may come before those that take up its two sides. Of equal merges, the
        leftmost comes first."""
        if not before:
            return True
        known = self.fits.get((before, last))
        if known is None:
            known = not any(
                (rank := self.rank.get((x, y))) is not None and rank < up_x and rank <= up_y
                for x, up_x in self._edge(before, 1) for y, up_y in self._edge(last, 0))
            if len(self.fits) >= 1_000_000:
                self.fits.clear()
            self.fits[before, last] = known
        return known

    def _step(self, text: str, at: int, end: str, state: Callable) -> tuple[str, int]:
        """The last token of text[:at] plus ``end``, and the number of tokens up to it.
        ``state`` gives the same of every shorter prefix, without an end."""
        for start in range(max(0, at - self.longest), at):
            piece = text[start:at] + end
            if piece in self.halves or at - start == 1:
                before, count = state(start)
                if self.stands(before, piece):
                    return piece, count + 1
        raise ValueError(f"no tokens for {text[:at]!r}")

    def _open(self, prefix: str) -> tuple[str, int]:
        """The last token and the count of a prefix that goes on."""
        if not prefix:
            return "", 0
        return self._step(prefix, len(prefix), "", lambda k: self.prefixes[prefix[:k]])

    def word_counts(self, word: str, every: bool = True) -> list[int]:
        """Tokens of every prefix of one word, by character, or of the whole word alone."""
        if every and word in self.contractions:
            # Cut short, a contraction is an apostrophe and letters, which are words apart.
            cut = [sum(self.word_counts(w, False)[0] for w in self.word.findall(word[:k]))
                   for k in range(1, len(word))]
            return cut + self.word_counts(word, False)
        raw = word.encode().decode("latin-1")
        if len(raw) <= self.prefixes.longest:
            def state(k: int) -> tuple[str, int]:
                return self.prefixes[raw[:k]]
        else:  # prefixes of very long words aren't kept beyond the word
            states = [("", 0)]
            state = states.__getitem__
            for k in range(1, len(raw)):
                states.append(self._step(raw, k, "", state))
        ends = accumulate(len(c.encode()) for c in word) if every else [len(raw)]
        return [self._step(raw, k, END, state)[1] for k in ends]

    def normalised(self, text: str) -> str:
        return text.lower() if text.isascii() else LOWER.normalize_str(text)

    def _parts(self, text: str) -> list[tuple[str, bool]]:
        """The text, normalised, cut at special tokens: (part, is special)."""
        parts, at = [], 0
        for m in self.special_at.finditer(text):
            parts += [(self.normalised(text[at:m.start()]), False), (m[0], True)]
            at = m.end()
        return [*parts, (self.normalised(text[at:]), False)]

    def count(self, text: str) -> int:
        total = at = 0
        if self.special_at.search(text):
            for m in self.special_at.finditer(text):
                total += self._count(text[at:m.start()]) + 1
                at = m.end()
            text = text[at:]
        return total + self._count(text)

    def _count(self, text: str) -> int:
        if SEPARATORS.search(text):  # white space to split(), but not to the tokenizer
            return self.chunks.compute(text)
        return sum(map(self.chunks.__getitem__, text.split()))

    def prefix_counts(self, text: str) -> np.ndarray:
        """Tokens of the first k characters of the normalised text, for k = 0 to its length."""
        parts = self._parts(text)
        out = np.zeros(sum(len(p) for p, _ in parts) + 1, np.int64)
        base = at = 0
        tail, before = "", 0  # the last word and the count before it: a special token's
        for part, special in parts:  # beginning may still join that word's symbols
            if special:
                for k in range(1, len(part)):
                    out[at + k] = before + self.count(tail + part[:k])
                base += 1
                out[at + len(part)] = base
                tail, before = "", base
            else:
                done = 0
                for m in self.word.finditer(part):
                    out[at + done + 1: at + m.start() + 1] = base
                    counts = self.word_counts(m[0])
                    out[at + m.start() + 1: at + m.end() + 1] = np.array(counts) + base
                    tail, before, done = m[0], base, m.end()
                    base += counts[-1]
                out[at + done + 1: at + len(part) + 1] = base
                if done < len(part):
                    tail, before = "", base
            at += len(part)
        return out

    def fitting(self, text: str, limit: int) -> int:
        """Characters of the longest prefix of the normalised text with at most ``limit``
        tokens. Whole words are skipped by their totals; only the word in which the limit is
        passed is looked into."""
        if self.special_at.search(text):
            return int(np.flatnonzero(self.prefix_counts(text) <= limit)[-1])
        text = self.normalised(text)
        base, best = 0, len(text)
        for m in self.word.finditer(text):
            if base >= limit:  # any part of this word is a token more
                return m.start() if base == limit else best
            total = self.totals[m[0]]
            if base + total > limit:
                fit = [k for k, c in enumerate(self.word_counts(m[0]), 1) if base + c <= limit]
                best = m.start() + max(fit, default=0)
            base += total
        return best


@lru_cache(maxsize=2)
def counter(path: str) -> PrefixCounter:
    """One counter per worker and file, so that its tables outlive a task."""
    return PrefixCounter(path)


def count_tokens(docs: DataFrame, path: str, limit: int) -> DataFrame:
    """doc_id, n_bytes, n_tokens, over_limit and ``fitting_chars``: how many characters of the
    normalised text fit in ``limit`` tokens (NULL if all do). ``path`` names the vocabulary file,
    which every executor must be able to open."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = counter(path)
        texts_ = batch.column("text").to_pylist()
        n = [tokens.count(t) for t in texts_]
        fit = [tokens.fitting(t, limit) if c > limit else None for t, c in zip(texts_, n)]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_bytes"), pa.array(n, pa.int64()),
             pa.array(fit, pa.int64())], ["doc_id", "n_bytes", "n_tokens", "fitting_chars"])

    rows = texts(docs).withColumn("n_bytes", utf8_length(F.col("text")))
    return map_slices(
        rows, count, "doc_id bigint, n_bytes bigint, n_tokens bigint, fitting_chars bigint",
    ).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"),
             "fitting_chars")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, against a context of 2,048 tokens."""
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"),
                        tokenizer_path("word_bpe_49k.json"), 2048)
