"""The filter audit against applying every order of the filters to made-up documents one by one."""

import itertools
import random
import re

from tabspark.llm import filter_audit
from tests.llm.test_corpus import WORD, prose, table

LABELS = "doc_id bigint, quality int, toxic int, text string, part string"


def failures(text, i, rows):
    words = WORD.findall(text)
    return {name for name, failed in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
        "E": i is not None and any(j is not None and j < i and (t or "") == text for j, t, *_ in rows)}.items()
        if failed}


def test_every_order_equals_filtering_one_by_one(spark):
    rnd = random.Random(11)
    texts = [prose(rnd, rnd.choice([150, 250])) for _ in range(12)] + [None, "", " \n", "tie " * 300]
    texts = [(t or "") + rnd.choice(["", "", " #", " SHOUTING" * 40]) if t else t for t in texts]
    rows = [(i, rnd.choice(texts), "en", rnd.choice(["a", "b", "", None])) for i in range(70)]
    rows += [rows[0], rows[0], (None, texts[0], "en", "a"), (None, texts[0], "en", "a"), (3, texts[1], "en", "b")]
    labels = [(i, rnd.choice([0, 1, None]), rnd.choice([0, 1]), "x", "x") for i in range(0, 70, 2)]
    labels += [(2, 1, None, "x", "x"), (None, 1, 1, "x", "x"), (999, 1, 1, "x", "x")]
    good, toxic = ({i for i, *m in labels if i is not None and m[k] == 1} for k in (0, 1))

    want = {}
    for part in {r[3] or "" for r in rows}:
        docs = [(r[0], failures(r[1] or "", r[0], rows)) for r in rows if (r[3] or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in map("".join, itertools.permutations("ABCDE")):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                shapley[f] += len(gone)
                want[part, order, step] = [
                    len(left), len(gone), sum(f in d[1] for d in docs) - len(gone),
                    sum(d[1] == {f} for d in docs), sum(d[0] in good for d in gone),
                    sum(d[0] in toxic for d in gone)]
        for (p, order, step), row in want.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    got = filter_audit.audit_filters(table(spark, rows), spark.createDataFrame(labels, LABELS)).collect()
    assert len(got) == len(want) == 120 * 5 * 3
    assert {tuple(r)[:3]: [*r[3:]] for r in got} == want


def test_empty_tables(spark):
    docs, labels = table(spark, [(1, "a", None, None)]), spark.createDataFrame([], LABELS)
    assert filter_audit.audit_filters(table(spark, []), labels).collect() == []
    assert filter_audit.audit_filters(docs, labels).where("removed = 1").count() == 120
