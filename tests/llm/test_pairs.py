"""Similar texts, benchmark copies and components against brute force."""

import random

from panelcast.llm.components import connected_components
from panelcast.llm.decontamination import find_copies, without_copies
from panelcast.llm.similarity_join import keep_one_of_each, perhaps_among, similar_texts

WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "el", "ino", "ur")]


def text(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


def test_similar_texts_equal_brute_force(documents, scratch_dir):
    rng = random.Random(1)
    rows = [(-1, None), (-2, ""), (-3, "one two"), (-4, "one two")]
    for group in range(12):
        words = text(rng, 120).split()
        for copy in range(4):
            changed = list(words)
            for _ in range(copy * 2):
                changed[rng.randrange(120)] = "changed"
            rows.append((group * 10 + copy, " ".join(changed)))
    grams = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} for i, t in rows if (w := (t or "").split())}
    links = {i: {j for j in grams if j != i and len(grams[i] & grams[j]) >= 0.8 * len(grams[i] | grams[j])} for i, _ in rows if i in grams}
    found = {r.doc_id: r for r in similar_texts(documents([(i, t, None, None) for i, t in rows]), scratch_dir).collect()}
    assert len(found) == len(rows)
    for i, _ in rows:
        assert found[i].n_links == len(links.get(i, ()))
        reach, rest = {i}, [i]
        while rest:
            new = links.get(rest.pop(), set()) - reach
            reach |= new
            rest += new
        assert found[i].class_id == min(reach)


def test_marked_ids_pass_and_few_others(spark):
    # made-up ids, negative and with equal low bits among them
    ids = [0, -1, 63, 64, 2**27, -(2**63), *range(10_000, 12_000)]
    wanted = perhaps_among(spark.createDataFrame([(i,) for i in ids], "id long"), bits=20)
    asked = spark.createDataFrame([(i,) for i in ids] + [(i * 7919,) for i in range(20_000, 40_000)], "id long")
    passed = [r.id for r in asked.filter(wanted("id")).collect()]
    assert set(ids) <= set(passed) and len(passed) < len(ids) + 200


def test_one_of_each_group_stays(documents, scratch_dir):
    docs = documents([(1, "a b c d e f", "en", None), (2, "a b c d e f", None, "x"), (2, "a b c d e f", None, "x"), (3, "g h i j k l", None, None)])
    kept = keep_one_of_each(docs, scratch_dir)
    assert kept.columns == docs.columns and sorted(r.text[0] for r in kept.collect()) == ["a", "g"]
    assert keep_one_of_each(docs.limit(0), scratch_dir + "/none").count() == 0


def test_components_of_chains_and_stars(spark, scratch_dir):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long"), scratch_dir).collect()}
    assert found == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 130)}}


def test_edited_copies_of_benchmark_items_are_found(spark, documents, scratch_dir):
    rng = random.Random(2)
    items = [text(rng, 30) for _ in range(5)]
    edited = items[1].split()
    edited[7] = edited[20] = "other"
    del edited[13]
    docs = documents([(1, f"{text(rng, 50)} {items[0].upper()}, {text(rng, 500)}", None, None), (2, " ".join(edited), None, None), (3, text(rng, 300), None, None), (4, None, None, None), (None, "", None, None)])
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, "too short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_copies(docs, benchmark, scratch_dir).collect()} == {(1, 0), (2, 1)}
    clean = without_copies(docs, benchmark, scratch_dir + "/clean")
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {3, 4, None}
    assert find_copies(docs, benchmark.limit(0), scratch_dir + "/none").count() == 0


def test_copies_that_share_only_common_words_in_a_row_are_found(spark, documents, scratch_dir):
    # made-up texts; the copy differs in every part of the item that is rare elsewhere
    rng = random.Random(3)
    common, rare = rng.sample(WORDS, 12), "qa qb qc qd qe qf qg qh qi qj".split()
    copy = common + [w if i % 2 else "other" for i, w in enumerate(rare)]
    docs = documents([(1, " ".join(copy), None, None), *((i, " ".join(common[:8] if i % 2 else common[4:]), None, None) for i in range(2, 50))])
    benchmark = spark.createDataFrame([(0, " ".join(common + rare))], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_copies(docs, benchmark, scratch_dir).collect()} == {(1, 0)}
