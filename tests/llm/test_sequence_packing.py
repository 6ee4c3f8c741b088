"""Packing against the library's ids, exact bounds and a plain best fit, on made-up documents."""

import collections
import itertools
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tabspark.llm import sequence_packing
from tabspark.llm.byte_tokens import ByteTokens
from tests.llm.test_corpus import prose, table

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("specials", [True, False])
def test_ids_equal_the_library(specials):
    library, rnd = Tokenizer.from_file(VOCABULARY), random.Random(3)
    library.encode_special_tokens = not specials
    parts = [" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "a", "b's", "'ll", "é", "漢", "😀", "12", "!",
             "<|endoftext|>", "Ɤ", "\r\n", "İ", "\x00"]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(0, 9))) for _ in range(3000)] + [" " * 1_200_000 + "b"]
    tokens = ByteTokens(VOCABULARY)
    for text in texts:
        assert tokens.encode(text, specials).tolist() == library.encode(text, add_special_tokens=False).ids


def fewest(lengths, capacity):
    """The fewest sequences, by trying every placement of the longest piece left."""
    def fits(left, rooms):
        return not left or any(fits(left[1:], [*rooms[:k], r - left[0], *rooms[k + 1:]])
                               for k, r in enumerate(rooms) if r >= left[0] and r not in rooms[:k])
    return next(n for n in itertools.count() if fits(sorted(lengths, reverse=True), [capacity] * n))


def test_bounds_and_best_fit_around_the_optimum():
    rnd, tight = random.Random(1), 0
    for _ in range(300):
        capacity = rnd.choice([10, 17, 24])
        lengths = sorted(rnd.choices(range(1, capacity + 1), k=rnd.randint(1, 9)), reverse=True)
        sequences, offsets = sequence_packing.best_fit(lengths, capacity)
        bound = sequence_packing.least_sequences(np.bincount(lengths, minlength=capacity + 1))
        assert bound <= fewest(lengths, capacity) <= sequences.max() + 1
        tight += bound == sequences.max() + 1
        rooms = []  # the plain rule: the fullest sequence that has room
        for n, s, at in zip(lengths, sequences, offsets):
            fitting = [r for r in rooms if r >= n]
            assert capacity - at == (min(fitting) if fitting else capacity)
            if fitting:
                rooms.remove(min(fitting))
            rooms.append(capacity - at - n)
    assert tight > 250


@pytest.mark.parametrize("group_pieces", [20, 20_000])
def test_documents_are_packed_whole(spark, group_pieces):
    rnd = random.Random(7)
    rows = [(i, prose(rnd, rnd.choice([1, 5, 20, 70])), "en", "a") for i in range(300)]
    rows += [(300, None, None, None), (301, "", None, None), (302, "<|endoftext|> x", None, None)]
    rows += [rows[0]] * 40 + [(None, rows[1][1], None, None)] * 3 + [(303, " a" * 127, None, None)]
    got = sequence_packing.pack_documents(table(spark, rows), VOCABULARY, capacity=64,
                                          group_pieces=group_pieces).collect()
    library, want = Tokenizer.from_file(VOCABULARY), []
    for i, text, *_ in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        cuts = [0, *range(len(ids) % 64 or 64, len(ids), 64), len(ids)]
        want += [(i, k, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes()))
                 for k, (a, b) in enumerate(itertools.pairwise(cuts))]
    assert sorted((tuple(r)[:5] for r in got), key=repr) == sorted(want, key=repr)
    sequences = collections.defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for placed in sequences.values():
        placed.sort()
        assert [at for at, _ in placed] == [0, *itertools.accumulate(n for _, n in placed)][:-1]
        assert sum(n for _, n in placed) <= 64
    bound = sequence_packing.least_sequences(np.bincount([w[3] for w in want], minlength=65))
    assert bound <= len(sequences) <= bound * 1.02 + 1


def test_an_empty_table(spark):
    assert sequence_packing.pack_documents(table(spark, []), VOCABULARY).collect() == []
