"""Packing tokenised documents into as few training sequences of fixed length as can be.

Every document ends with a separator token. Longer ones are cut into pieces of a full sequence each, of which
the first may be shorter. The pieces are dealt at random into groups that one task can pack, by best fit
decreasing: the longest piece first, each into the fullest sequence that has room. Dual feasible functions give a
lower bound on the sequences that a group's lengths need, whatever the packing, and so certify most groups.

What is not certified goes on: groups above their bound hand on all sequences with room left, certified ones only
their emptiest. These are dealt out anew, whole, so that groups exchange documents, and are packed again; a group
keeps the sequences it was given if packing anew doesn't save one. Rounds end when all sequences together meet
the bound of the whole table, or none was saved.

Defined results: a NULL text counts as empty and is the separator alone. Rows without an id and repeated rows are
packed like any other. Sequence numbers are unique but have gaps.
"""

from __future__ import annotations

import zlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm.byte_tokens import byte_tokens
from tabspark.llm.rows import map_slices, texts, tokenizer_path, written

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PIECE = [field.split(" ")[0] for field in PIECE_SCHEMA.split(", ")]


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of each piece: full ones, and before them what is left over."""
    first = length % capacity or min(length, capacity)
    return [(0, first)] + [(at, capacity) for at in range(first, length, capacity)]


def token_pieces(docs: DataFrame, path: str, capacity: int, separator: int) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of every piece of every document. ``path`` names the
    vocabulary file, which every executor must be able to open."""

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for i, text in enumerate(batch.column("text").to_pylist()):
            ids = np.append(byte_tokens(path).encode(text, specials=True), separator).astype("<u4")
            rows += [(i, k, at, n, zlib.crc32(ids[at:at + n]))
                     for k, (at, n) in enumerate(cut(len(ids), capacity))]
        source, piece, start, length, crc = map(pa.array, zip(*rows))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(source), piece.cast(pa.int32()), start, length, crc],
            PIECE)

    return map_slices(texts(docs), encode, PIECE_SCHEMA)


def least_sequences(counts: np.ndarray, finest: int = 16) -> int:
    """A lower bound on the sequences that hold ``counts[n]`` pieces of each length n up to the capacity.

    A dual feasible function maps the lengths of any full sequence to a sum of at most 1, so its sum over all
    pieces is such a bound. Tried are, for every threshold t, the one that counts lengths above capacity - t as
    full and those below t as nothing, followed by rounding down to multiples of 1/k in between."""
    size = len(counts) - 1
    lengths, best = np.arange(size + 1), 0
    full = np.append(np.cumsum(counts[::-1])[::-1], 0)  # pieces of at least each length
    t = np.arange(1, size // 2 + 1)
    for k in range(finest):
        scale = max(k, 1) * size
        worth = lengths if k == 0 else np.where((k + 1) * lengths % size == 0, k * lengths,
                                                (k + 1) * lengths // size * size)
        sums = np.append(0, np.cumsum(worth * counts))  # over pieces below each length
        bounds = sums[size - t + 1] - sums[t] + scale * full[size - t + 1]
        best = max(best, -(-int(bounds.max()) // scale), -(-int(sums[-1]) // scale))
    return best


def best_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, placed in the order given."""
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]  # sequences by the room they have left
    some, opened = 0, 0  # the bits of ``some`` tell which rooms have sequences
    sequences, offsets = np.zeros((2, len(lengths)), np.int64)
    for i, length in enumerate(lengths):
        fitting = some >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = rooms[room].pop()
            if not rooms[room]:
                some ^= 1 << room
        else:
            room, sequence, opened = capacity, opened, opened + 1
        sequences[i], offsets[i] = sequence, capacity - room
        if room > length:
            rooms[room - length].append(sequence)
            some |= 1 << room - length
    return sequences, offsets


def pack_group(rows: pa.Table, capacity: int) -> pa.Table:
    """Place one group's pieces. ``open`` marks those of the sequences to hand on."""
    rows = rows.sort_by([("length", "descending"), ("row", "ascending")])
    row, length = rows["row"].to_numpy(), rows["length"].to_numpy()
    placed, offset = best_fit(length.tolist(), capacity)
    if not rows["sequence_id"].null_count:
        given, old = np.unique(rows["sequence_id"].to_numpy(), return_inverse=True)
        if len(given) <= placed.max() + 1:
            placed, offset = old, rows["offset"].to_numpy()
    used = np.bincount(placed, length).astype(np.int64)
    loose = used < capacity
    if len(used) == least_sequences(np.bincount(length, minlength=capacity + 1)):
        loose &= np.arange(len(used)) == np.argmin(used)
    number = np.full(len(used), np.iinfo(np.int64).max)
    np.minimum.at(number, placed, row)  # a sequence is named after one of its pieces
    return pa.Table.from_pydict({
        **{c: rows[c] for c in (*PIECE, "row")}, "sequence_id": number[placed], "offset": offset,
        "open": loose[placed]})


def place(pieces: DataFrame, capacity: int, group_pieces: int, most_rounds: int) -> DataFrame:
    """The pieces with sequence_id and offset, packed in at most ``most_rounds`` rounds."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[length] = count
    bound, left, handed_on, closed, done = least_sequences(counts), int(counts.sum()), None, 0, []
    pieces = pieces.withColumns({c: F.lit(None).cast("bigint") for c in ("sequence_id", "offset")})
    for turn in range(most_rounds):
        # Pieces are dealt one by one at first, later by whole sequences.
        group = F.pmod(F.xxhash64(F.coalesce("sequence_id", "row"), F.lit(turn)),
                       F.lit(-(-left // group_pieces) or 1))
        packed = written(pieces.groupBy(group).applyInArrow(
            lambda rows: pack_group(rows, capacity),
            f"{PIECE_SCHEMA}, row bigint, sequence_id bigint, offset bigint, open boolean"), "packed")
        sequences, loose, left = packed.agg(
            *(F.count_if(F.expr(e)) for e in ("offset = 0", "offset = 0 and open", "open"))).first()
        if closed + sequences == bound or sequences == handed_on or turn == most_rounds - 1:
            done.append(packed)
            break
        done.append(packed.where("not open"))
        pieces, handed_on, closed = packed.where("open").drop("open"), loose, closed + sequences - loose
    return reduce(DataFrame.unionByName, done).select(*PIECE, "sequence_id", "offset")


def pack_documents(docs: DataFrame, path: str, capacity: int = 1024, separator: int = 2,
                   group_pieces: int = 20_000, most_rounds: int = 4) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, and its place: sequence_id and offset."""
    pieces = token_pieces(docs, path, capacity, separator)
    return place(written(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces"),
                 capacity, group_pieces, most_rounds)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                          tokenizer_path("byte_bpe_50k.json"))
