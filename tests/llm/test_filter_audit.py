"""The filter audit against running every order of the filters one by one."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from panelcast.llm import filter_audit


def fails(text, smaller_texts):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
        "E": text in smaller_texts,
    }


def one_by_one(rows, labels):
    """(part, order, step) to the numbers of that step, by filtering lists."""
    judged, out, shapley = [], {}, Counter()
    for key, text, part, *_ in rows:
        judged.append((key, part or "", fails(text or "", {(t or "") for k, t, *_ in rows if k < key})))
    for part in {p for _, p, _ in judged}:
        for order in permutations("ABCDE"):
            left = [(k, f) for k, p, f in judged if p == part]
            everyone = list(left)
            for step, name in enumerate(order, 1):
                gone, left = [r for r in left if r[1][name]], [r for r in left if not r[1][name]]
                failing = sum(f[name] for _, f in everyone)
                alone = sum(f[name] and sum(f.values()) == 1 for _, f in everyone)
                shapley[part, name] += len(gone)
                good, toxic = (sum(labels.get(k, (0, 0))[i] == 1 for k, _ in gone) for i in (0, 1))
                out[part, "".join(order), step] = [len(left), len(gone), failing - len(gone), alone, good, toxic]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_audit_equals_running_every_order(documents, spark, scratch_dir):
    rng = random.Random(3)
    words = [a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
    rows = []
    for i in range(120):
        text = " ".join(rng.choice(words[: rng.choice([20, 150])]) for _ in range(rng.choice([30, 100, 101])))
        text = text.upper() if rng.random() < 0.3 else text
        rows.append((i * 3 % 121, text + rng.choice(["", " #", "\n|", " é"]), rng.choice(["en", "de", None, ""]), None))
    rows += [(200 + i, rows[i % 4][1], "fr", None) for i in range(30)] + [(300, None, "en", None), (301, "", None, None)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(250)}
    table = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(documents(rows), table, scratch_dir).collect()
    expected = one_by_one(rows, labels)
    assert len(found) == len(expected) == 4 * 600
    for r in found:
        assert (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley) == expected[r.part, r.filter_order, r.step]


def test_rows_that_repeat_or_lack_a_key(documents, scratch_dir):
    rows = [(1, "same", "en", None), (1, "same", "en", None), (2, "same", "en", None), (None, "same", "en", None), (None, "own", "en", None)]
    failed = filter_audit.failed_filters(documents(rows), scratch_dir).collect()
    assert sorted((r.doc_id or 0, r.fails & filter_audit.REPEATED > 0) for r in failed) == [(0, False), (0, False), (1, False), (1, False), (2, True)]


@pytest.mark.parametrize("text", ["", " \t\n\x0b\x0c\r ", "a" * 3_000_000, "é " * 200_000])
def test_empty_and_long_texts(text):
    found = fails(text, ())
    bits = filter_audit.text_failures(text.encode(), len(text))
    assert [bits >> i & 1 for i in range(4)] == [found[f] for f in "ABCD"]


def test_no_documents_give_no_rows(documents, spark, scratch_dir):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(documents([]), labels, scratch_dir).count() == 0
