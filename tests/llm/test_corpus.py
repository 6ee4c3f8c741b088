"""Corpus operators on small made-up rows: NULLs, empty and long texts, ties, repeated rows, empty
tables and extra columns whose names clash with the operators' own."""

import collections
import hashlib
import html
import io
import itertools
import math
import os
import random
import re
import struct

import numpy as np
import pytest
import sentencepiece
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabspark.llm import (
    curriculum,
    exact_dedup,
    html_text,
    license_scan,
    piece_codec,
    quality_rules,
    similar_sets,
    token_counts,
    toxicity,
    warc_archives,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, " \
         "kept string, sig string, size string, n string, label string, ids string"
BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark, rows):
    """Rows of (doc_id, text, lang, source) with clashing extra columns."""
    return spark.createDataFrame(
        [(*r, 0, "x", "x", "x", "x", "x", "x") for r in rows], SCHEMA)


def prose(rnd, n):
    return " ".join(rnd.choice(["an", "the", "river", "stone", "Über", "of", "light", "moves",
                                "42", "slowly,"]) + str(rnd.randrange(90)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Random prose with near copies of one text, exact copies, repeats and odd texts."""
    rnd = random.Random(5)
    base = prose(rnd, 150).split(" ")
    out = [(i, prose(rnd, rnd.choice([3, 60, 200])), rnd.choice(["en", None]),
            rnd.choice(["b", "a", None])) for i in range(60)]
    for i in range(60, 110):
        copy = list(base)
        for k in rnd.sample(range(150), rnd.choice([1, 1, 2, 4])):
            copy[k] = f"new{rnd.randrange(9)}"
        out.append((i, " ".join(copy), "en", "a"))
    odd = [None, "", " \n\t", "one", "one two", "ONE two", "a b c d", "\xa0 \x1c\x85 é",
           "long" * 3000, "tie tie tie " * 40]
    out += [(110 + i, t, None, "a") for i, t in enumerate(odd)]
    return [*out, out[61], out[61], (None, out[62][1], "en", "a"),
            (130, out[0][1] + " ", "en", "b"), (131, out[0][1], "en", "b")]


def test_every_operator_takes_an_empty_table(spark):
    docs = table(spark, [])
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    for result in (exact_dedup.find_copies(docs), quality_rules.judge_quality(docs),
                   similar_sets.group_similar(docs), curriculum.plan_mix(docs),
                   license_scan.scan_licenses(docs), piece_codec.encoding_digests(docs, PIECES),
                   token_counts.count_tokens(docs, BPE, 9), html_text.extract_text(pages),
                   toxicity.score_texts(docs, toxicity.train(docs, docs, "n_chars"))):
        assert result.collect() == []


def test_copies(spark, rows):
    groups = collections.defaultdict(list)
    for i, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((i, len(text or "")))
    want = []
    for text, members in groups.items():
        keep = min(members, key=lambda m: (-m[1], m[0] is None, m[0] or 0))[0]
        want += [(i, keep, len(members), i == keep, hashlib.sha256(text.encode()).hexdigest())
                 for i, _ in members]
    got = exact_dedup.find_copies(table(spark, rows).repartition(5), owners=3)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("count, span, bits", [(1, 9, 3), (500, 10**6, 11), (40, 50, 0)])
def test_golomb_round_trip(count, span, bits):
    values = np.unique(np.random.default_rng(count).integers(0, span, count))
    code = exact_dedup.golomb_encode(values, bits)
    assert (exact_dedup.golomb_decode(code, len(values), bits) == values).all()


def test_near_copies(spark, rows):
    sets = []
    for i, text, *_ in rows:
        words = [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        n = min(4, len(words))
        sets.append((i, {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if n else set()))
    root = {i: i for i, _ in sets if i is not None}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for (i, a), (j, b) in itertools.combinations([s for s in sets if s[0] is not None], 2):
        if a and b and 100 * len(a & b) >= 85 * len(a | b):
            low, high = sorted((top(i), top(j)))
            root[high] = low
    got = similar_sets.group_similar(table(spark, rows)).where("doc_id is not null").collect()
    assert sorted(map(tuple, got)) == sorted(
        (i, len(s), top(i)) for i, s in sets if i is not None)


def test_split_groups_find_the_same_links():
    rnd = random.Random(2)
    sets = [np.array(sorted(rnd.sample(range(40), rnd.randint(28, 34)))) for _ in range(60)]

    def parts(links):
        root = list(range(len(sets)))
        for a, b in links:
            root = [root[b] if r == root[a] else r for r in root]
        return {frozenset(i for i in range(len(sets)) if root[i] == r) for r in set(root)}

    pairs = [(i, j) for i, j in itertools.combinations(range(len(sets)), 2)
             if 100 * len(np.intersect1d(sets[i], sets[j])) >= 75 * len(np.union1d(sets[i], sets[j]))]
    assert parts(similar_sets.linked(sets, 75, block=7)) == parts(pairs)


def test_word_statistics(spark, rows):
    want = []
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {k + d for k, w in enumerate(zip(words, words[1:], words[2:]))
                   if windows[w] > 1 for d in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        want.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                     len(lines) - len(set(lines)), len(covered),
                     len(words) < 50 or 100 * len(covered) > 50 * len(words)))
    got = quality_rules.judge_quality(table(spark, rows)).collect()
    assert sorted((tuple(r)[:7] for r in got), key=repr) == sorted(want, key=repr)
    assert all(r.kept != r.base_failed for r in got)  # too few rows for an estimate


def test_outliers_go_and_regular_texts_stay(spark):
    rnd = random.Random(3)
    docs = [(i, prose(rnd, rnd.randint(80, 400)), "en", "a") for i in range(300)]
    junk = [(300 + i, " ".join(f"{w}%%%" for w in prose(rnd, 200).split()), "en", "a")
            for i in range(40)]
    got = {r.doc_id: r.kept for r in quality_rules.judge_quality(table(spark, docs + junk)).collect()}
    assert all(got[i] for i in range(300)) and not any(got[i] for i in range(300, 340))


def test_small_groups_are_judged_by_their_language_or_all(spark):
    rnd = random.Random(8)
    groups = [("en", "a", 150), ("en", "small", 20), ("rare", "b", 12), (None, None, 5)]
    docs = [(prose(rnd, rnd.randint(80, 400)), *g[:2]) for g in groups for _ in range(g[2])]
    junk = [(" ".join(f"{w}%%%" for w in prose(rnd, 200).split()), *g[:2])
            for g in groups for _ in range(3)]
    got = {r.doc_id: r.kept for r in quality_rules.judge_quality(table(
        spark, [(i, *d) for i, d in enumerate(docs + junk)])).collect()}
    assert [got[i] for i in range(len(got))] == [True] * len(docs) + [False] * len(junk)


@pytest.mark.parametrize("copies", [165, 300])
def test_near_copies_do_not_make_other_texts_outliers(spark, copies):
    rnd = random.Random(4)
    docs = [prose(rnd, rnd.randint(80, 400)) for _ in range(200)]
    base = prose(rnd, 150).split()
    for _ in range(copies):
        words = list(base)
        for k in rnd.sample(range(150), rnd.choice([1, 2, 4])):
            words[k] = f"new{rnd.randrange(9)}"
        docs.append(" ".join(words))
    docs += [" ".join(f"{w}%%%" for w in prose(rnd, 200).split()) for _ in range(20)]
    got = {r.doc_id: r.kept for r in quality_rules.judge_quality(table(
        spark, [(i, t, "en", "a") for i, t in enumerate(docs)])).collect()}
    assert sum(got[i] for i in range(200)) >= 196 and not any(got[200 + copies + i] for i in range(20))


def test_repetition_and_symbols_alone_are_outliers(spark):
    rnd = random.Random(9)
    docs = [prose(rnd, rnd.randint(80, 1500)) for _ in range(200)]
    lines = "\n".join(f"Menu\n{prose(rnd, 4)}" for _ in range(40))
    symbols = prose(rnd, 200) + "".join(f" {w}$" for w in prose(rnd, 60).split())
    got = {r.doc_id: r.kept for r in quality_rules.judge_quality(table(
        spark, [(i, t, "en", "a") for i, t in enumerate([*docs, lines, symbols])])).collect()}
    assert [got[i] for i in range(202)] == [True] * 200 + [False] * 2


def test_prefix_counts_equal_the_library():
    library, counter = Tokenizer.from_file(BPE), token_counts.PrefixCounter(BPE)

    def count(text):
        return len(library.encode(text, add_special_tokens=False).ids)

    for text in ("", "\uA7CB \u1C89", "We'll see 'start l'l", "ΑΣ İé \x1c x\x85y 漢字 😀 ١٢ 123", "x" * 70 + "!" * 60,
                 "a!!<|startoftext|>c<|endoftext|> d"):
        assert counter.count(text) == count(text)
        normal = "".join(p for p, _ in counter._parts(text))
        counts = counter.prefix_counts(text)
        assert counts.tolist() == [count(normal[:k]) for k in range(len(normal) + 1)]
        fit = counter.fitting(text, 3)
        assert count(normal[:fit]) <= 3 and (fit == len(normal) or count(normal[:fit + 1]) > 3)


def test_token_counts(spark, rows):
    library = Tokenizer.from_file(BPE)
    got = token_counts.count_tokens(table(spark, rows), BPE, 100).collect()
    want = [(i, len((t or "").encode()), n := len(library.encode(
        t or "", add_special_tokens=False).ids), n > 100) for i, t, *_ in rows]
    assert sorted((tuple(r)[:4] for r in got), key=repr) == sorted(want, key=repr)


def test_pieces(spark, rows):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    encoded = piece_codec.encode_texts(table(spark, rows), PIECES, decode=True).collect()
    text = {i: t or "" for i, t, *_ in rows}
    for r in encoded:
        if r.doc_id is not None:
            assert r.ids == library.encode(text[r.doc_id])
            assert r.decoded == library.decode(r.ids)
            assert r.ends[:-1] == r.starts[1:] and (r.ends or [0])[-1] == len(
                text[r.doc_id].encode())


def test_encoding_digests(spark, rows):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    got = piece_codec.encoding_digests(table(spark, rows), PIECES).collect()
    want = []
    for i, text, *_ in rows:
        ids = library.encode(text or "")
        want.append((i, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                     hashlib.sha256(library.decode(ids).encode()).hexdigest(), len((text or "").encode())))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("squeeze", [True, False])
def test_normalising_models_keep_places(tmp_path, squeeze):
    """A model with the library's NFKC map: ids and spans as the library gives them."""
    model, other = (sentencepiece.sentencepiece_model_pb2.ModelProto() for _ in range(2))
    with open(PIECES, "rb") as file:
        model.ParseFromString(file.read())
    other.ParseFromString(sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc").serialized_model_proto())
    model.normalizer_spec.precompiled_charsmap = other.normalizer_spec.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = squeeze
    path = tmp_path / "nfkc.model"
    path.write_bytes(model.SerializeToString())
    library = sentencepiece.SentencePieceProcessor(model_file=str(path))
    codec = piece_codec.PieceCodec(str(path))
    for text in ("", "  ", "ﬁne  ①② Ｆｕｌｌ ㍿ ", "éa ​ x\x07y \n z  ", "한국어 ½ ™"):
        ids, starts, ends = codec.encode(text)
        pieces = library.encode(text, return_type="proto").pieces
        assert ids.tolist() == [p.id for p in pieces]
        assert all((a, b) == (p.begin, p.end) for a, b, p in zip(starts, ends, pieces)
                   if not p.piece.startswith("<0x"))


def test_toxicity_on_held_out_texts(spark):
    rnd = random.Random(4)
    docs = [(i, prose(rnd, rnd.randint(5, 300)) + (" you vile gremlin" if i % 5 == 0 else ""),
             "en", "a") for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)],
                                   "doc_id bigint, toxic int")
    model = toxicity.train(table(spark, docs), labels)
    scores = {r.doc_id: r.score for r in toxicity.score_texts(
        table(spark, [*docs, (900, None, None, None), (901, "", None, None)]), model).collect()}
    right = [(scores[i] >= 0.7) == (i % 5 == 0) for i in range(400, 600)]
    assert sum(right) >= 196 and scores[900] == scores[901] < 0.7


LICENSES = pytest.mark.parametrize("text, labels, places", [
    (None, "", 0), ("CC BY cc-by", "cc-by", 2),
    ("Released under the terms of the MIT License.", "mit-notice", 0),
    ("Released under terms of the MIT License.", "", 0),
    ("licensed under the GNU General Public License, version 2", "gpl,gpl-2.0", 1),
    ("Licensed under the Apache License 2.0", "apache-2.0", 0)])


GNU = "under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License"


@pytest.mark.parametrize("text, label", [
    (GNU.format("General Public License", 2), "gpl-2.0"), (GNU.format("General Public License", 3), "gpl-3.0"),
    (GNU.format("Lesser General Public License", 2.1), "lgpl-2.1"),
    (GNU.format("Affero General Public License", 3), "agpl-3.0"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mpl-2.0"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "cc-by"),
    ("licensed under a Creative Commons Attribution-ShareAlike 3.0 License", "cc-by-sa"),
    ("To the extent possible under law, A. Nyone has waived all copyright and related or neighboring rights", "cc0"),
    ("This is free and unencumbered software released into the public domain.", "unlicense"),
    ("// SPDX-License-Identifier: Apache-2.0", "apache-2.0")])
def test_standard_notices_have_labels(text, label):
    assert label in license_scan.scan(text.encode(), license_scan.PHRASES, license_scan.TEMPLATES)["labels"].split(",")


@LICENSES
def test_licenses(spark, text, labels, places):
    row = license_scan.scan_licenses(table(spark, [(1, text, None, None)])).first()
    assert (row.labels, row.n_base) == (labels, places)


def test_mix_meets_targets(spark, rows):
    docs = table(spark, rows)
    plan = curriculum.plan_mix(docs)
    got = plan.collect()
    size = collections.Counter()
    for _, text, _, source in rows:
        size[source] += len(WORD.findall(text or ""))
    weight = {"a": 5, "b": 2, None: 1}
    target, free, left = {}, set(weight), sum(size.values())
    while free:
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        full = {s for s in free if share[s] > 3 * size[s]} or free
        for s in full:
            target[s] = min(share[s], 3 * size[s])
        left -= sum(target[s] for s in full)
        free -= full
    by = collections.defaultdict(list)
    for r in got:
        assert r.taken <= 3 * r.size and all(0 <= t <= 1 for t in r.positions)
        by[r.source_size].append(r)
    for s, total in size.items():
        assert math.isclose(by[total][0].target, target[s])
        assert abs(sum(r.taken for r in by[total]) - target[s]) <= max(r.size for r in by[total])
    assert sorted(map(repr, got)) == sorted(map(repr, curriculum.plan_mix(docs).collect()))


def test_archives(spark, tmp_path):
    """A round trip of made-up pages, with equal, empty and NULL payloads."""
    rnd = random.Random(6)
    data = [(i, f"http://a.example/{i}\r\nü", f"<p>{prose(rnd, 50)}</p>") for i in range(150)]
    data += [(200, None, None), (201, "u", ""), (202, "u", data[3][2]), (203, "u", data[3][2])]
    pages = spark.createDataFrame(data, "page_id bigint, url string, html string")
    archives = warc_archives.write_archives(pages, str(tmp_path / "a"), archive_bytes=4000)
    archives = spark.createDataFrame(archives.collect(), archives.schema)
    got = {r.page_id: r for r in warc_archives.read_archives(archives).collect()}
    assert len(got) == len(data)
    for i, url, page in data:
        payload = (page or "").encode()
        first = min(j for j, _, other in data if (other or "") == (page or ""))
        assert got[i].payload_digest == warc_archives.payload_digest(payload)
        assert (got[i].payload_bytes, got[i].url) == (len(payload), url or "")
        assert (got[i].record_type, got[i].refers_to) == (
            ("response", None) if i == first else ("revisit", first))
        assert i != first or bytes(got[i].payload) == payload


def test_archives_of_other_writers():
    """Made-up records with foreign ids, field names in lower case, and a compressed dictionary."""
    def record(kind, fields, block):
        return (f"WARC/1.0\r\nwarc-type: {kind}\r\nwarc-record-id: <urn:uuid:7>\r\nwarc-date: 2026-01-01T00:00:00Z\r\n"
                f"{fields}content-length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"

    info = record("warcinfo", "content-type: application/warc-fields\r\n", b"software: other")
    http = b"HTTP/1.1 200 OK\r\n\r\n<p>Hi"
    digest = hashlib.sha1(b"<p>Hi").hexdigest()
    page = record("response", f"content-type: application/http\r\nWARC-Payload-Digest: SHA1:{digest}\r\n", http)
    words = zstandard.train_dictionary(2000, [f"{i} ".encode() * 9 + info for i in range(900)], k=64, d=8)
    packed = zstandard.ZstdCompressor().compress(words.as_bytes())
    frames = zstandard.ZstdCompressor(dict_data=words)
    archive = struct.pack("<II", warc_archives.DICTIONARY_FRAME, len(packed)) + packed + frames.compress(info) \
        + frames.compress(page)
    got = [warc_archives.parse_record(r) for r in warc_archives.read_records(io.BytesIO(archive))]
    assert [(r["record_type"], r["page_id"], r["record_id"], r["payload"]) for r in got] == [
        ("warcinfo", None, "<urn:uuid:7>", b"software: other"), ("response", None, "<urn:uuid:7>", b"<p>Hi")]
    assert got[1]["payload_digest"] == warc_archives.payload_digest(b"<p>Hi")


def test_a_damaged_archive_is_refused():
    sink = io.BytesIO()
    sink.close, writer = (lambda: None), warc_archives.ArchiveWriter(sink)
    writer.add(warc_archives.build_record(1, "u", b"text", None, False, "2026-01-01T00:00:00Z"))
    writer.close()
    data = sink.getvalue()
    record = next(warc_archives.read_records(io.BytesIO(data)))
    with pytest.raises(ValueError):
        list(warc_archives.read_records(io.BytesIO(data[:-5])))
    with pytest.raises(ValueError):
        warc_archives.parse_record(record.replace(b"text\r\n", b"test\r\n"))


PAGE = """<html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header>
<nav><a href="/">Home</a></nav><div class="box">Same on every page</div><div id="cookie-notice">Ok?
</div>{}<form>Name</form><section class="comments"><p>First!</p></section><footer>&copy;</footer>
</body></html>"""


def test_page_text(spark):
    bodies = [f"<div class=text><h1>No {i}</h1><p>A &amp; B{i}<br>c <b>d</b>\n<p>e &lt;f&gt;</div>"
              for i in range(8)]
    data = [(i, f"http://h.example/{i}", PAGE.format(b)) for i, b in enumerate(bodies)]
    data += [(90, "http://one.example/", PAGE.format("<article>x<script>if(a<b)</script></article>")),
             (91, "not a url", None), (92, None, "plain < text"), (93, "http://h.example", "")]
    got = {r.page_id: r.text for r in html_text.extract_text(
        spark.createDataFrame(data, "page_id bigint, url string, html string")).collect()}
    for i in range(8):
        assert got[i] == f"No {i}\n\nA & B{i} c d\n\ne <f>"
    assert [got[i] for i in (90, 91, 92, 93)] == ["x", "", "plain < text", ""]
    assert html.unescape("&copy;") not in "".join(got.values())


def test_copied_pages_keep_their_text(spark):
    copy = "<html><body><div class=text><h1>Same</h1><p>The same page</div></body></html>"
    other = "<html><body><div class=text><h1>Other {0}</h1><p>Page {0}</div></body></html>"
    article = "<html><body><div class=a><article><h2>Recipe</h2><p>No {}</article></div></body></html>"
    data = [(i, f"http://copies.example/{i}", copy) for i in range(60)]
    data += [(60 + i, f"http://copies.example/o{i}", other.format(i)) for i in range(6)]
    data += [(70 + i, f"http://only.example/{i}", copy) for i in range(6)]
    data += [(80 + i, f"http://articles.example/{i}", article.format(i)) for i in range(8)]
    got = {r.page_id: r.text for r in html_text.extract_text(
        spark.createDataFrame(data, "page_id bigint, url string, html string")).collect()}
    assert {got[i] for i in [*range(60), *range(70, 76)]} == {"Same\n\nThe same page"}
    assert [got[60 + i] for i in range(6)] == [f"Other {i}\n\nPage {i}" for i in range(6)]
    assert [got[80 + i] for i in range(8)] == [f"Recipe\n\nNo {i}" for i in range(8)]


LONG = " ".join(["A sentence of the main text."] * 20)


@pytest.mark.parametrize("source, text", [
    ('<div class="layout has-sidebar"><article>Text</article></div>', "Text"),
    ("<form id=page><div class=menu>Home</div><article>Text</article></form>", "Text"),
    (f"<div class=notice><main>{LONG}</main></div><p>Imprint", LONG),
    (f"<div><p>{LONG}</div><article class=card>Teaser</article>", f"{LONG}\n\nTeaser"),
    (f"<article>{LONG}</article><div class=related><article>Teaser</article></div>", LONG),
    (f"<main>{LONG}</main><ol class=comments><li><article class=comment-body>Hi</article></ol>", LONG),
    ("<div class=site-footer>Imprint</div><template><article>No</article></template>Text", "Text")])
def test_articles_in_marked_parts(source, text):
    assert html_text.Page(source).text() == text


def test_training_order(spark):
    docs = table(spark, [(i, "w " * (i + 1), "en", "ab"[i % 2]) for i in range(20)])
    plan = curriculum.plan_mix(docs)
    order = [r.doc_id for r in curriculum.in_training_order(docs, plan).collect()]
    due = sorted((t, r.doc_id) for r in plan.select("doc_id", F.col("positions")).collect()
                 for t in r.positions)
    assert order == [i for _, i in due]
