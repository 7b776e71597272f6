"""Placing documents: who moves when the tree changes, and what each row carries."""

import zlib
from collections import Counter

from pyspark.sql import functions as F

from panelcast.llm import sharding
from panelcast.llm.sharding import Node


def placed(spark, tree, n=20_000):
    return {r.id: r.shard for r in spark.range(n).select("id", sharding.shard_of(F.col("id"), tree).alias("shard")).collect()}


def test_a_new_shard_takes_rows_only_into_itself(spark):
    tree = sharding.even_tree()
    before, after = placed(spark, tree), placed(spark, sharding.with_shard(tree, 24))
    moved = [k for k in before if before[k] != after[k]]
    assert {after[k] for k in moved} == {24} and abs(len(moved) - 800) < 150
    assert set(before.values()) == set(range(24)) and max(Counter(before.values()).values()) < 1000


def test_weights_set_shares_and_confine_movement(spark):
    def tree(weight):
        return (Node(0, (Node(0, (Node(0), Node(1, own_weight=weight))), Node(1, (Node(2),)))), Node(1, (Node(0, (Node(3), Node(4), Node(5, own_weight=0.0))),)))

    before, after = placed(spark, tree(1.0)), placed(spark, tree(3.0))
    shares = Counter(after.values())
    assert all(abs(shares[s] / 20_000 - w / 7) < 0.015 for s, w in enumerate([1, 3, 1, 1, 1, 0]))
    # nothing moves between the shards of the region that keeps its weight, nor out of the one that gains some
    assert all(after[k] not in (3, 4) for k in before if before[k] != after[k])


def test_rows_keep_size_checksum_and_a_slot(documents, scratch_dir):
    texts = {1: "é" * 9, 2: None, 3: "", 4: "x" * 2_000_000}
    rows = [(i, t, None, None) for i, t in texts.items()] + [(4, texts[4], None, None), (None, "a", None, None)] + [(i, "same", None, None) for i in range(10, 300)]
    found = sharding.place_documents(documents(rows), sharding.even_tree(2, 1, 2), scratch_dir).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id in texts:
            raw = (texts[r.doc_id] or "").encode()
            assert (r["size"], r.text_crc32) == (len(raw) + 8, zlib.crc32(raw))
    for shard in range(4):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.place_documents(documents([]), sharding.even_tree(), scratch_dir + "/none").count() == 0
