"""Exact self-join of documents by the Jaccard similarity of their word n-grams.

Equal sets are one class from the start. A class can only have a partner if most of its n-grams
occur elsewhere too, which a quarter of all n-grams, chosen by hash, already rules out for most
texts. The classes left are indexed by their rarest shared n-grams: two sets that are similar enough
have one of these in common. All sets that meet in an index list are sent to the list's smallest
member, so each similar pair meets in some group, and near copies meet in few.

Groups use the relations between sets. Index lists are blocked by set size and by the n-gram's
position in the set, rare ones first. Blocks whose sizes or remaining members can't add a link are
skipped, and so are all later positions where the first ones have nothing in common. Once a set's
overlaps are known, those of a similar set are derived from them by the few n-grams in which both
differ. Each group returns a
spanning forest of its links, never all pairs; large groups are split into blocks that are compared
in separate tasks. Links across groups are joined by alternating star contractions.

Defined results: NULL and empty texts have no n-grams and link with nothing; texts with fewer words
than an n-gram are one n-gram of all their words. Rows without a doc_id take their class's component
and link no others. Sets are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm.rows import map_slices, texts, utf8, written

_SPACE = np.isin(np.arange(256), [*b" \t\n\x0b\x0c\r"]).astype(np.int8)
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    """base^0, base^1, ... modulo 2^64, at least ``count`` of them."""
    known = _POWERS.get(base)
    if known is None or len(known) < count:
        steps = np.full(max(2 * count, 1 << 16), base, np.uint64)
        steps[0] = 1
        known = _POWERS[base] = np.cumprod(steps)
    return known[:count]


def shingles(text: bytes, width: int = 4) -> np.ndarray:
    """The sorted, distinct hashes of the ``width``-word shingles of a UTF-8 text."""
    return np.unique(shingle_hashes(text, width))


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """The hash of each ``width``-word shingle of a UTF-8 text, in order."""
    codes = np.frombuffer(text.lower(), np.uint8)  # of bytes, lower() changes A to Z only
    edges = np.flatnonzero(np.diff(_SPACE[codes], prepend=1, append=1))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_BYTES[codes] * _powers(_BASE, len(codes)), out=sums[1:])
    words = (sums[ends] - sums[starts]) * _powers(pow(_BASE, -1, 1 << 64), len(codes))[starts]
    words = (words ^ words >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    size = min(width, len(words))
    n = len(words) - size + 1
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = (out ^ out >> np.uint64(29)) * np.uint64(0x94D049BB133111EB) + words[k:k + n]
    return (out ^ out >> np.uint64(32)) * np.uint64(_BASE)


def _needed(n: Column, percent: int) -> Column:
    """The overlap that a set of size ``n`` has at least with any similar set."""
    return F.ceil(n * percent / 100)


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n, sig (the set's hash) and ``probes``, its n-grams in the lowest hash quarter."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [shingles(t, width) for t in utf8(batch.column("text"))]
        probes = [s[:np.searchsorted(s, np.uint64(1 << 62))].view(np.int64) for s in sets]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
             pa.array(_signatures(sets), pa.int64()), _lists(probes)],
            ["doc_id", "n", "sig", "probes"])

    return map_slices(texts(docs), run, "doc_id bigint, n bigint, sig bigint, probes array<bigint>")


def _signatures(sets: list[np.ndarray]) -> list[int]:
    return [xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) for s in sets]


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts)))


def candidates(docs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """id, sig, n and all n-grams of the classes that may have a partner. Ids are short numbers, which
    cost less to shuffle than hashes; a class has several where rows repeat a doc_id."""
    alone = sets.select("sig", F.explode("probes").alias("gram")).groupBy("gram").agg(
        F.min("sig").alias("sig"), F.max("sig").alias("other")) \
        .where("sig = other").groupBy("sig").agg(F.count("*").alias("alone"))
    classes = sets.where("n > 0 and doc_id is not null").groupBy("sig").agg(
        F.min("doc_id").alias("doc_id"), F.min("n").alias("n"))
    open_ = written(classes.join(alone, "sig", "left").where(
        F.coalesce("alone", F.lit(0)) <= F.col("n") - _needed(F.col("n"), percent))
        .select("doc_id", "sig"), "open-classes")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [shingles(t, width) for t in utf8(batch.column("text"))]
        mine = [i for i, (a, b) in enumerate(zip(_signatures(found), batch.column("sig")
                                                 .to_pylist())) if a == b]
        return pa.RecordBatch.from_arrays(
            [batch.column("sig").take(pa.array(mine, pa.int64())),
             pa.array([len(found[i]) for i in mine], pa.int64()),
             _lists([found[i].view(np.int64) for i in mine] or [np.zeros(0, np.int64)])
             .slice(0, len(mine))], ["sig", "n", "grams"])

    return map_slices(_sifted(texts(docs), open_).join(open_, "doc_id"), run,
                      "sig bigint, n bigint, grams array<bigint>") \
        .withColumn("id", F.monotonically_increasing_id())


def _sifted(docs: DataFrame, wanted: DataFrame, slots: int = 1 << 19) -> DataFrame:
    """``docs`` without most of those whose doc_id isn't ``wanted``, so that their texts aren't shuffled. Each wanted id
    sets a bit of a table of ``slots`` 64-bit words, which bounds what is broadcast (12 MB). With far more wanted ids
    than bits, nothing is sifted out, and the join that follows does all the work."""
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(64 * slots))
    mask = F.expr("shiftleft(1L, cast(_bit % 64 as int))")
    words = wanted.select(bit.alias("_bit")).groupBy(F.expr("_bit div 64").alias("_slot")).agg(
        F.bit_or(mask).alias("_mask"))
    return docs.withColumn("_bit", bit).join(F.broadcast(words), F.expr("_bit div 64") == F.col("_slot")) \
        .where(F.col("_mask").bitwiseAND(mask) != 0).select(*docs.columns)


def meeting_groups(sets: DataFrame, percent: int) -> DataFrame:
    """(leader, id): who meets whom. Every similar pair shares a leader."""
    grams = sets.select("id", F.explode("grams").alias("gram"))
    shared = grams.groupBy("gram").agg(F.count("*").alias("sets")).where("sets > 1")
    # N-grams of one set alone come first in the order, so the shared ones fill what is left of
    # the prefix in which similar sets must meet.
    index = written(grams.join(shared, "gram").groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("sets", "gram"))).alias("g")).join(sets.select("id", "n"), "id")
        .withColumn("prefix", F.size("g") - _needed(F.col("n"), percent).cast("int") + 1)
        .where("prefix > 0").select("id", F.explode(F.slice("g", F.lit(1), F.col("prefix"))).alias("g"))
        .select("id", F.col("g.gram").alias("gram")), "rare-grams")
    leaders = index.groupBy("gram").agg(F.min("id").alias("leader"), F.count("*").alias("sets")) \
        .where("sets > 1").select("gram", "leader")
    return index.join(leaders, "gram").select("leader", "id").distinct()


class IndexLists:
    """For every n-gram, the sets that have it."""

    def __init__(self, sets: list[np.ndarray], vocabulary: int):
        self.count = len(sets)
        members = np.repeat(np.arange(len(sets), dtype=np.int32), [len(s) for s in sets])
        grams = np.concatenate(sets)
        order = np.argsort(grams, kind="stable")
        self.members = members[order]
        self.at = np.searchsorted(grams[order], np.arange(vocabulary + 1))

    def overlaps(self, grams: np.ndarray) -> np.ndarray:
        """For each set, how many of ``grams`` it has."""
        a, size = self.at[grams], self.at[grams + 1] - self.at[grams]
        places = np.repeat(a - np.cumsum(size) + size, size) + np.arange(size.sum())
        return np.bincount(self.members[places], minlength=self.count)


class SizeBlock:
    """Index lists of sets of neighbouring sizes, apart for the positions in which similar sets must
    meet and for those after them; and which of the sets aren't linked to anything yet."""

    def __init__(self, first: int, sets: list[np.ndarray], percent: int, vocabulary: int):
        self.first, self.sizes = first, np.array([len(s) for s in sets])
        self.early = IndexLists([s[:_reach(s, percent)] for s in sets], vocabulary)
        self.late = IndexLists([s[_reach(s, percent):] for s in sets], vocabulary)
        self.waiting = np.ones(len(sets), bool)

    def overlaps(self, grams: np.ndarray) -> np.ndarray:
        return self.early.overlaps(grams) + self.late.overlaps(grams)

    def meets(self, own: np.ndarray, percent: int) -> bool:
        """Whether a waiting set shares one of the first positions, without which none is similar."""
        return bool((self.early.overlaps(own[:_reach(own, percent)])[self.waiting] > 0).any())


def _reach(grams: np.ndarray, percent: int) -> int:
    """In how many of its first positions a set must meet any similar one."""
    return len(grams) + len(grams) * -percent // 100 + 1


def linked(sets: list[np.ndarray], percent: int, block: int = 1024) -> list[tuple[int, int]]:
    """A spanning forest of the links among ``sets`` (sorted distinct n-grams): pairs of (member,
    root) by index."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    grams, local, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rarity = np.empty(len(grams), np.int64)
    rarity[np.argsort(uses, kind="stable")] = np.arange(len(grams))
    cuts = np.cumsum([0, *map(len, sets)])
    sets = [np.sort(rarity[local[cuts[i]:cuts[i + 1]]]) for i in order]
    blocks = [SizeBlock(i, sets[i:i + block], percent, len(grams)) for i in range(0, len(sets), block)]
    out = []
    for root in range(len(sets)):
        home = blocks[root // block]
        if not home.waiting[root - home.first]:
            continue
        home.waiting[root - home.first] = False
        # Sets to expand, each with a similar set and that one's overlaps by block.
        queue: deque = deque([(root, None, {})])
        while queue:
            now, like, known = queue.popleft()
            own, answers = sets[now], {}
            if like is not None:
                gained = np.setdiff1d(own, sets[like], assume_unique=True)
                lost = np.setdiff1d(sets[like], own, assume_unique=True)
            for b, part in enumerate(blocks):
                if (100 * part.sizes[-1] < percent * len(own)
                        or percent * part.sizes[0] > 100 * len(own) or not part.waiting.any()):
                    continue
                if b in known:
                    both = known[b] + part.overlaps(gained) - part.overlaps(lost)
                elif not part.meets(own, percent):
                    continue
                else:
                    both = part.overlaps(own)
                answers[b] = both
                new = np.flatnonzero(part.waiting & (
                    100 * both >= percent * (len(own) + part.sizes - both)))
                part.waiting[new] = False
                for i in (new + part.first).tolist():
                    out.append((int(order[i]), int(order[root])))
                    queue.append((i, now, answers))
    return out


def find_links(sets: DataFrame, groups: DataFrame, percent: int, most: int = 4000) -> DataFrame:
    """(a, b): links that connect all similar sets of each group. A group of more than ``most``
    sets is split into blocks, and every two blocks are compared in a task of their own."""
    blocks = groups.groupBy("leader").agg(
        F.ceil(F.count("*") / most).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = groups.join(blocks, "leader").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("leader", "id", F.least("own", "other").alias("i"),
                F.greatest("own", "other").alias("j"))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["id"].to_numpy()
        pairs = np.array(linked(list(rows["grams"]), percent), np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    return placed.join(sets.select("id", "grams"), "id").groupBy("leader", "i", "j") \
        .applyInPandas(link, "a bigint, b bigint")


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` but the roots, the smallest of each component.

    Alternating star contractions: every node points its larger neighbours, then its smaller ones,
    to the smallest it knows, until nothing changes.
    """
    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
                     .first())

    links = written(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        links = both.where("b > a").join(least, "a").select(
            F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("root"))
        links = written(links.join(least, "a").select(F.col("b").alias("a"), "root")
                        .unionByName(least).where("a != root")
                        .select("a", F.col("root").alias("b")).distinct(), "links")
        after = state(links)
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = after


def group_similar(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id that links
    of at least ``percent`` % similarity reach."""
    sets = written(shingle_sets(docs, width), "shingle-sets")
    compared = written(candidates(docs, sets, width, percent), "candidates")
    roots = connected(find_links(compared, meeting_groups(compared, percent), percent))
    classes = sets.where("n > 0").groupBy("sig").agg(F.min("doc_id").alias("first_id"))
    members = compared.join(roots, F.col("id") == F.col("node"), "left").groupBy("sig").agg(
        F.min(F.coalesce("root", "id")).alias("root")).join(classes, "sig")
    smallest = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = classes.join(members.join(smallest, "root").select("sig", "component_id"), "sig", "left")
    return sets.select("doc_id", "n", "sig").join(named, "sig", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.coalesce("component_id", "first_id")).otherwise(F.col("doc_id"))
        .alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return group_similar(spark.read.parquet(f"{folder}/documents.parquet"))
