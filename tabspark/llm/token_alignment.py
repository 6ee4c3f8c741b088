"""Alignment of two tokenizers' tokens over the same texts, and how often each pair of tokens goes together.

Both tokenizers cut a text's bytes; where both end a token, the text falls into groups that hold the same bytes in
both. The common ends are found by merging the two sorted lists of token ends along the merge path: binary
searches on its diagonals divide the merge into pieces of equal work, whatever lies where, and every piece finds its
common ends by itself. An end that lies in one list's piece and the other list's next one is stitched afterwards.

The two tokens that end a group together are linked. As one of them then ends with the other's bytes, the
vocabularies alone bound the number of different pairs (a few per token), however large the corpus is. So the
counts of all pairs fit in every task, and documents are scored by look-ups.

Defined results: NULL and empty texts have no tokens, nor have texts that a tokenizer doesn't give back byte by byte.
Repeated rows count one by one.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tabspark.llm.byte_tokens import byte_tokens
from tabspark.llm.rows import map_slices, texts, tokenizer_path, written

WORK = 1 << 16
SPACE = "▁"  # stands for a space in pieces


def merge_cuts(a: np.ndarray, b: np.ndarray, work: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the merge path of two sorted lists, equal values from ``a`` first, crosses every ``work``-th diagonal:
    how many values of each list lie before."""
    diagonals = np.append(np.arange(0, len(a) + len(b), work), len(a) + len(b))
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        active = low < high
        goes_on = np.zeros(len(low), bool)
        goes_on[active] = a[middle[active]] <= b[(diagonals - middle - 1)[active]]
        low, high = np.where(goes_on, middle + 1, low), np.where(active & ~goes_on, middle, high)
    return low, diagonals - low


def common_ends(a: np.ndarray, b: np.ndarray, work: int = WORK) -> tuple[np.ndarray, np.ndarray]:
    """The places of the values that two strictly rising lists share, in each list."""
    cuts_a, cuts_b = merge_cuts(a, b, work)
    in_a, in_b = [], []
    for i, i_end, j, j_end in zip(cuts_a, cuts_a[1:], cuts_b, cuts_b[1:]):
        if 0 < i and j < j_end and a[i - 1] == b[j]:  # its other half lies in the piece before
            in_a.append([i - 1])
            in_b.append([j])
        _, x, y = np.intersect1d(a[i:i_end], b[j:j_end], assume_unique=True, return_indices=True)
        in_a.append(x + i)
        in_b.append(y + j)
    return tuple(np.concatenate(p).astype(np.int64) if p else np.zeros(0, np.int64) for p in (in_a, in_b))


class TokenPair:
    """Both tokenizers, with the bytes and the decimal number of every token."""

    def __init__(self, byte_path: str, piece_path: str):
        self.a = byte_tokens(byte_path)
        self.b = pieces = SentencePieceProcessor(model_file=piece_path)
        self.size = pieces.vocab_size()
        self.piece_bytes = [
            bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
            else pieces.id_to_piece(i).replace(SPACE, " ").encode() for i in range(self.size)]
        self.piece_lengths = np.array([*map(len, self.piece_bytes)])
        # Each id as written inside a group, and at the end of its half of the group.
        numbers = [str(i).encode() for i in range(max(len(self.a.lengths), self.size))]
        self.written = [n + mark for mark in (b",", b"|", b";") for n in numbers]
        self.numbers = len(numbers)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both, or none if either doesn't hold all bytes of a space and the text."""
        none = np.zeros(0, np.int32)
        if not text:
            return none, none
        b = self.b.encode(text)
        if b"".join(map(self.piece_bytes.__getitem__, b)) != b" " + text.encode():
            return none, none
        return self.a.encode(" " + text), np.array(b, np.int32)

    def spelled(self, a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray) -> list[bytes]:
        """Every token of both lists as text, in the order of their groups: a's tokens, then b's."""
        marks_a, marks_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        marks_a[in_a], marks_b[in_b] = self.numbers, 2 * self.numbers
        order = np.zeros(len(a) + len(b), np.int64)
        # Before a token stand the other list's tokens of all earlier groups; before b's also its own group's.
        order[np.arange(len(a)) + np.append(0, in_b + 1)[np.searchsorted(in_a, np.arange(len(a)))]] = a + marks_a
        order[np.arange(len(b)) + (in_a + 1)[np.searchsorted(in_b, np.arange(len(b)))]] = b + marks_b
        return [*map(self.written.__getitem__, order.tolist())]


@lru_cache(maxsize=1)
def token_pair(byte_path: str, piece_path: str) -> TokenPair:
    """One per worker, so that its tables outlive a task."""
    return TokenPair(byte_path, piece_path)


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``."""
    ends = np.cumsum(counts)
    totals = np.append(0, np.cumsum(values))
    return totals[ends] - totals[ends - counts]


def align(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """doc_id, n_a, n_b, groups_sha256 and ``links``, the linked pairs as a's id times b's vocabulary size plus b's
    id. The paths name the vocabulary files, which every executor must be able to open."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        pair = token_pair(byte_path, piece_path)
        found = [pair.encode(t) for t in batch.column("text").to_pylist()]
        n_a, n_b = (np.array([len(f[k]) for f in found]) for k in (0, 1))
        a, b = (np.concatenate([f[k] for f in found]).astype(np.int64) for k in (0, 1))
        # Texts follow one another, so that all are merged at once; they end together in both lists.
        in_a, in_b = common_ends(np.cumsum(pair.a.lengths[a]), np.cumsum(pair.piece_lengths[b]))
        spelled = pair.spelled(a, b, in_a, in_b)
        ends = np.cumsum(n_a + n_b)
        digests = [hashlib.sha256(b"".join(spelled[end - n:end])[:-1]).hexdigest() if n else ""
                   for n, end in zip((n_a + n_b).tolist(), ends.tolist())]
        cuts = np.searchsorted(in_a, np.append(0, np.cumsum(n_a))).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n_a), pa.array(n_b), pa.array(digests, pa.string()),
             pa.ListArray.from_arrays(pa.array(cuts), pa.array(a[in_a] * pair.size + b[in_b]))],
            ["doc_id", "n_a", "n_b", "groups_sha256", "links"])

    return map_slices(texts(docs), run, "doc_id bigint, n_a bigint, n_b bigint, groups_sha256 string, "
                                        "links array<bigint>")


def score_links(aligned: DataFrame, pieces: int) -> DataFrame:
    """Per document the number of groups and links, the links whose pair is the most frequent one of its b token, and
    the sum of their pairs' counts. ``pieces`` is b's vocabulary size."""
    counted = aligned.select(F.explode("links").alias("pair")).groupBy("pair").count() \
        .orderBy("pair").toArrow()  # bounded by the vocabularies
    pairs, counts = counted["pair"].to_numpy(), counted["count"].to_numpy()
    highest = np.zeros(pieces, np.int64)
    np.maximum.at(highest, pairs % pieces, counts)
    table = aligned.sparkSession.sparkContext.broadcast(
        (pairs, counts, counts == highest[pairs % pieces]))

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        pairs, counts, best = table.value
        links = batch.column("links")
        n = links.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        at = np.searchsorted(pairs, links.flatten().to_numpy())
        return pa.RecordBatch.from_arrays(
            [batch.column(c) for c in ("doc_id", "n_a", "n_b")]
            + [pa.array(n), pa.array(n), pa.array(_sums(best[at], n)), pa.array(_sums(counts[at], n)),
               batch.column("groups_sha256")],
            ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return map_slices(aligned, score, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
                                      "n_best bigint, count_sum bigint, groups_sha256 string", rows=4096)


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align the byte-level and the SentencePiece tokens of all documents."""
    paths = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_links(written(align(docs, *paths), "alignment"),
                       SentencePieceProcessor(model_file=paths[1]).vocab_size())
