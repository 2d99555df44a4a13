"""The filter audit against filters really applied one after another; all texts are made up for the test."""

import re
from collections import Counter
from itertools import permutations

from quadra.llm import filter_audit


def _fails(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {name for name, failed in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": re.search(r"[#$%&*|]", text)}.items() if failed}


def test_every_order_equals_filtering_by_hand(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "PART_ROWS", 4)  # cut the group of copies into several parts
    long = " ".join(f"word{i}" for i in range(250))
    texts = [long, long + " ü$", long.upper(), "a " * 300, "short", "short one", None, "", long + "\v\r\n", *[long] * 20, "SHORT & LOUD"]
    rows = [(i, t, ["web", None, "books"][i % 3]) for i, t in enumerate(texts)]
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, len(rows), 2)] + [(None, 1, 1)]
    documents = spark.createDataFrame([(*r, "x") for r in reversed(rows)] + [(None, long, "web", "x")], "doc_id long, text string, source string, hash string")
    got = filter_audit.audit(documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()

    seen, failing = set(), []
    for i, text, source in rows:
        failing.append((i, source or "", _fails(text or "") | ({"E"} if (text or "") in seen else set())))
        seen.add(text or "")
    failing.append((None, "web", _fails(long)))  # no id: no smaller one either
    good, toxic = {i for i, q, _ in labels if q and i is not None}, {i for i, _, t in labels if t and i is not None}
    expected, removals = [], Counter()
    for part in {"web", "", "books"}:
        mine = [d for d in failing if d[1] == part]
        for order in permutations("ABCDE"):
            left, gone = mine, []
            for step, name in enumerate(order, 1):
                here = [d for d in left if name in d[2]]
                left = [d for d in left if name not in d[2]]
                expected.append((part, "".join(order), step, len(left), len(here), sum(name in d[2] for d in gone), sum(d[2] == {name} for d in mine),
                                 sum(d[0] in good for d in here), sum(d[0] in toxic for d in here)))
                removals[part, name] += len(here)
                gone += here
    assert {tuple(r) for r in got} == {(*e, removals[e[0], e[1][e[2] - 1]]) for e in expected}
    assert len(got) == len(expected) == 3 * 600


def test_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, source string")
    assert filter_audit.audit(documents, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
