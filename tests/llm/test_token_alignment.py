"""Token alignment against the two libraries and a plain merge, on made-up documents."""

import collections
import hashlib
import itertools
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tabspark.llm import token_alignment
from tabspark.llm.byte_tokens import byte_characters
from tests.llm.test_corpus import prose, table

A_PATH, B_PATH = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in (
    "byte_bpe_50k.json", "piece_bpe_32k.model"))


@pytest.mark.parametrize("work", [1, 2, 7, 1000])
def test_merge_path_finds_all_common_values(work):
    rnd = np.random.default_rng(work)
    for _ in range(200):
        a, b = (np.unique(rnd.integers(0, rnd.integers(1, 60), rnd.integers(0, 40))) for _ in range(2))
        in_a, in_b = token_alignment.common_ends(a, b, work)
        assert a[in_a].tolist() == b[in_b].tolist() == np.intersect1d(a, b).tolist()
        cuts_a, cuts_b = token_alignment.merge_cuts(a, b, work)
        assert {*np.diff(cuts_a + cuts_b)[:-1]} <= {work}  # equal work


def aligned_plainly(text, a_tokens, b_tokens):
    """Groups of (a ids, b ids), or none."""
    (a, a_bytes), (b, b_bytes) = a_tokens(" " + text), b_tokens(text)
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return [], 0, 0
    ends_a, ends_b = ([*itertools.accumulate(map(len, x))] for x in (a_bytes, b_bytes))
    groups, i, j = [], 0, 0
    for end in sorted({*ends_a} & {*ends_b}):
        k, m = ends_a.index(end) + 1, ends_b.index(end) + 1
        groups.append((a[i:k], b[j:m]))
        i, j = k, m
    return groups, len(a), len(b)


def test_documents(spark):
    byte_library, pieces = Tokenizer.from_file(A_PATH), SentencePieceProcessor(model_file=B_PATH)
    byte_library.encode_special_tokens = True
    of = byte_characters()

    def a_tokens(text):
        ids = byte_library.encode(text, add_special_tokens=False).ids
        return ids, [bytes(of[c] for c in byte_library.id_to_token(i)) for i in ids]

    def b_tokens(text):
        ids = pieces.encode(text)
        names = [pieces.id_to_piece(i) for i in ids]
        return ids, [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode()
                     for i, n in zip(ids, names)]

    rnd = random.Random(12)
    odd = [None, "", " ", "\n\n a", "a▁b", "▁", "<|endoftext|> x", "<0x41> <s>", "漢字 😀😀 ﬁ é́", "x" * 5000,
           "\x00\x1c", "  two  spaces  "]
    rows = [(i, t, None, None) for i, t in enumerate([*odd, *(prose(rnd, 60) for _ in range(40))])]
    rows += [rows[-1]] * 3 + [(None, rows[-2][1], None, None)]
    plain = [(i, *aligned_plainly(t or "", a_tokens, b_tokens)) for i, t, *_ in rows]
    count = collections.Counter((a[-1], b[-1]) for _, groups, *_ in plain for a, b in groups)
    highest = collections.defaultdict(int)
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    want = []
    for i, groups, n_a, n_b in plain:
        links = [count[a[-1], b[-1]] for a, b in groups]
        text = ";".join("|".join(",".join(map(str, half)) for half in g) for g in groups)
        want.append((i, n_a, n_b, len(groups), len(groups),
                     sum(n == highest[b[-1]] for n, (_, b) in zip(links, groups)), sum(links),
                     hashlib.sha256(text.encode()).hexdigest() if groups else ""))
    got = token_alignment.score_links(token_alignment.align(table(spark, rows), A_PATH, B_PATH),
                                      pieces.vocab_size()).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert sum(w[3] == 0 for w in want) >= 4


def test_an_empty_table(spark):
    assert token_alignment.score_links(
        token_alignment.align(table(spark, []), A_PATH, B_PATH), 32_000).collect() == []
