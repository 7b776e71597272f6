"""Operators that judge, mix or write documents, one by one."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from panelcast.llm import archives, language, mixing, personal_data, quality, token_files, toxicity


def test_repeats_and_lines_are_counted(documents, scratch_dir):
    line = "a b c d e f g h i"
    docs = documents([(1, f"{line}\n{line}\n\n \n#x", "en", None), (2, None, None, None), (3, "", "en", None), (3, "", "en", None)])
    found = quality.judge_documents(docs, scratch_dir).select("doc.doc_id", "n_words", "n_dup_lines", "n_repeat_words", "n_symbols", "kept").collect()
    assert sorted(tuple(r) for r in found) == [(1, 19, 1, 18, 1, False), (2, 0, 0, 0, 0, False), (3, 0, 0, 0, 0, False), (3, 0, 0, 0, 0, False)]


def test_short_texts_without_common_words_are_dropped(documents, scratch_dir):
    # made-up words: some common ones make up most of every text but the last
    rng = random.Random(4)
    common = [a + b for a in "bdfg" for b in "aeio"]

    def text(n, share):
        return " ".join(rng.choice(common) if rng.random() < share else f"x{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(n))

    docs = documents([(i, text(40 if i < 10 else 200, 0.7), "en", None) for i in range(40)] + [(99, text(40, 0), "en", None)])
    assert {r.doc_id for r in quality.judge_documents(docs, scratch_dir).filter("not kept").select("doc.doc_id").collect()} == {99}


def test_junk_of_a_rare_language_is_dropped(documents, scratch_dir):
    # made-up texts: common words, a rare language with words of its own, and junk under rare tags
    rng = random.Random(5)

    def text(n, syllables):
        return " ".join("".join(rng.choice(syllables) for _ in range(3)) for _ in range(n))

    junk = [(90 + i, " ".join(f"{rng.randrange(10**6)}|#{rng.randrange(10**6)}" for _ in range(60)), f"x{i}", None) for i in range(3)]
    docs = documents([(i, text(100, ["da", "be"]), "en", None) for i in range(40)] + [(80, text(100, ["ku", "lo", "ši"]), "rare", None), *junk])
    assert {r.doc_id for r in quality.judge_documents(docs, scratch_dir).filter("not kept").select("doc.doc_id").collect()} == {90, 91, 92}


def test_mix_meets_targets_and_repeats(documents, scratch_dir):
    sizes = {"a": 200, "b": 400, "c": 300, None: 100}
    docs = documents([(1000 * k + i, "w " * (1 + i % 5), None, s) for k, (s, n) in enumerate(sizes.items()) for i in range(n)] + [(None, None, None, "a")])
    plan = mixing.mix_sources(docs, scratch_dir).collect()
    words = {s: sum(r["size"] for r in plan if r.source == s) for s in sizes}
    for source in sizes:
        own = [r for r in plan if r.source == source]
        assert own[0].target <= 3 * words[source] + 1e-6
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= 10
    assert max(r.copies for r in plan) <= 3
    again = mixing.mix_sources(docs.repartition(5), scratch_dir + "/again").collect()
    assert {(r.doc_id, r.copies) for r in plan} == {(r.doc_id, r.copies) for r in again}
    assert mixing.take_mix(docs, scratch_dir + "/taken").count() == sum(r.copies * r.rows for r in plan)
    assert mixing.mix_sources(docs.limit(0), scratch_dir + "/none").count() == 0


def test_token_files_hold_what_the_tokenizer_says(documents, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = {1: "Hello, World.\n\tIt's 2024… ça va? x.,", 2: None, 5: "", 9: " é b <|endoftext|> ABC,, naïve."}
    manifest = token_files.write_token_files(documents([(i, t, None, None) for i, t in texts.items()] + [(5, "twice", None, None), (None, "no key", None, None)]), path, scratch_dir)
    rows = {(r.key, r.n_tokens): r for r in token_files.read_token_files(manifest).collect()}
    tokenizer = Tokenizer.from_file(path)
    for key in (1, 2, 9):
        ids = [*tokenizer.encode(texts[key] or "", add_special_tokens=False).ids, 2]
        assert rows[key, len(ids)].ids_crc32 == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
    assert len(rows) == 6
    row = manifest.first()
    shard = token_files.Shard(row.path, row.width)
    assert len(shard.get(5)) == 2 and shard.get(77) == []


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(0).choice(10**12, 5000, replace=False)
    assert sorted(token_files.PerfectHash.build(keys).slots(keys)) == list(range(5000))


def test_identifiers_are_found_by_form_and_by_context(documents, scratch_dir):
    # made-up addresses and account names
    docs = documents([(i, f"text {i} write to user{i}@mail.example today", None, None) for i in range(20)] + [(50, "please write to user77(at)mail now", None, None), (51, None, None, None)])
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs, scratch_dir).collect()}
    assert all(len(found[i].base) == 1 and not found[i].added for i in range(20))
    assert [(s.kind, s.start) for s in found[50].added] == [("email", 16)] and found[51].base == []


def test_numbers_in_groups_are_whole_identifiers(documents, scratch_dir):
    # made-up phone numbers
    docs = documents([(i, f"text {i} please call +1 (303) 555-01{i:02} today", None, None) for i in range(20)] + [(50, "please call (303) 555-0188 today", None, None), (51, "call 303 555 0199, 7 days", None, None)])
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs, scratch_dir).collect()}
    assert all(len(found[i].base) == 1 and not found[i].added for i in range(20))
    assert [tuple(s) for s in found[50].added] == [("phone", 12, 26)]
    assert [tuple(s) for s in found[51].added] == [("phone", 5, 18)]


def test_disguised_insults_score_high(documents, spark, scratch_dir):
    # made-up training rows
    words = ["".join(p) for p in zip("bdfgklmnpr" * 3, "aeiou" * 6, "lmnrst" * 5, strict=True)]
    rows = [(" ".join(words[(i * k) % 30] for k in range(1, 12)) + (" stupid " if i % 4 == 0 else " ") + words[i % 30], int(i % 4 == 0)) for i in range(200)]
    labelled = spark.createDataFrame(rows, "text string, label int").select(toxicity.folded("text").alias("folded"), "label")
    lexicon = toxicity.learn_lexicon(labelled, scratch_dir + "/stems")
    docs = documents([(1, "so 5tuр1d", None, None), (2, "so nice", None, None), (3, None, None, None)])
    scores = {r.doc_id: r.score for r in toxicity.score_texts(docs, lexicon).collect()}
    assert scores[1] >= 0.7 and scores[2] == scores[3] == 0


def test_gradients_match_differences():
    network = language.ByteNetwork(["a", "b"], size=3)
    network.weights = [w.astype(np.float64) for w in network.weights]
    codes, there = language.pad([b"abc", b"d"])
    target = np.array([0, 1])

    def loss():
        p = network.positions(codes, there)
        return -(np.log(p[:, np.arange(2), target]) * there.T).sum() / there.sum()

    for weight, gradient in zip(network.weights, network.gradients(codes, there, target), strict=True):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before = weight[at]
        weight[at] = before + 1e-4
        up = loss()
        weight[at] = before - 1e-4
        assert gradient[at] == pytest.approx((up - loss()) / 2e-4, rel=2e-2, abs=1e-4)
        weight[at] = before


def test_archives_return_every_record(spark, scratch_dir):
    pages = spark.createDataFrame([(1, "u", "<p>é"), (2, None, "<p>é"), (3, "v", None), (4, "v", ""), (None, "w", "x")], "page_id long, url string, html string")
    rows = {r.page_id: r for r in archives.read_archives(archives.write_archives(pages, scratch_dir)).collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in rows.items()} == {
        1: ("revisit", 2, 5), 2: ("response", None, 5), 3: ("revisit", 4, 0), 4: ("response", None, 0), None: ("response", None, 1)
    }
    assert bytes(rows[2].payload).decode() == "<p>é" and re.fullmatch("[A-Z2-7]{32}", rows[1].payload_digest)
