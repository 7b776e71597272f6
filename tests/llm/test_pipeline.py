"""The whole pipeline on a small corpus with planted copies."""

import random
from collections import Counter

import corpus_pipeline


def test_only_clean_documents_come_through_once(spark, documents, scratch_dir):
    # made-up words; every text is drawn anew
    rng = random.Random(6)
    words = ["".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(3)) for _ in range(400)]

    def text(n):
        return [rng.choice(words) for _ in range(n)]

    item, twin = text(20), text(120)
    edited = [*twin[:60], "other", *twin[61:]]
    clean = {i: text(80 + i) for i in range(60)}
    planted = {100: twin, 101: edited, 102: twin, 200: [*text(50), *item, *text(50)], 300: text(10), 301: text(9) * 10}
    rows = [(i, " ".join(t), "xx", "web") for i, t in (clean | planted).items()] + [(400, None, None, "web"), (401, "", "xx", None)]
    documents(rows).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, " ".join(item)), (2, None)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    kept = Counter(r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).select("doc_id").collect())
    assert set(kept.values()) == {1}
    assert set(clean) <= set(kept)
    assert len(set(kept) & {100, 101, 102}) == 1 and len(kept) == len(clean) + 1


def test_no_documents_give_no_tokens(spark, documents, scratch_dir):
    documents([(1, "x", None, None)]).limit(0).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
