"""Finding benchmark items inside training documents.

Runs of a few words that a document shares with a benchmark item are seeds.
Every seed gives a passage of the document, as long as the item with room on
both sides. Smith-Waterman alignment scores the passage against the whole item
word by word, so edited and paraphrased copies are found as well as exact ones.
Only passages that share too few words with the item to reach the least score,
in whatever order, are not aligned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.runs import run_folder, stored

SEED = 4
MATCH, MISMATCH, GAP = 2, -1, -1
#: Benchmark words held in each task at once; a larger benchmark is searched in blocks.
BLOCK_WORDS = 2_000_000


def plain_words(text: Column) -> Column:
    """Hashes of the words of a text, without case and punctuation."""
    return F.transform(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), lambda w: F.xxhash64(w))


def seed_hashes(words: np.ndarray) -> np.ndarray:
    h = words.view(np.uint64)
    out = np.zeros(max(0, len(h) - SEED + 1), dtype=np.uint64)
    for i in range(SEED):
        out = (out ^ h[i : i + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


class Seeds:
    """The seeds of some benchmark items, sorted for look-ups."""

    def __init__(self, items: list[np.ndarray]):
        hashes = [seed_hashes(x) for x in items]
        every = np.concatenate([*hashes, np.zeros(0, dtype=np.uint64)])
        order = np.argsort(every, kind="stable")
        self.hashes = every[order]
        self.item = np.repeat(np.arange(len(items)), [len(h) for h in hashes])[order]
        self.at = np.concatenate([*(np.arange(len(h)) for h in hashes), np.zeros(0, dtype=np.int64)])[order]
        self.lengths = [len(x) for x in items]
        self.filter = np.zeros(2**20, dtype=bool)  # most words of most documents end here
        self.filter[self.hashes & np.uint64(2**20 - 1)] = True

    def passages(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(item, from, to) of each passage of a document."""
        own = seed_hashes(words)
        at = np.flatnonzero(self.filter[own & np.uint64(2**20 - 1)])
        low, high = np.searchsorted(self.hashes, own[at], "left"), np.searchsorted(self.hashes, own[at], "right")
        hits = sorted((int(self.item[k]), int(p - self.at[k])) for p, a, b in zip(at, low, high, strict=True) for k in range(a, b))
        start = 0
        for i in range(1, len(hits) + 1):
            item, shift = hits[start]
            room = self.lengths[item] // 2 + 1
            if i == len(hits) or hits[i][0] != item or hits[i][1] > shift + room:
                last = hits[i - 1][1]
                yield item, max(0, shift - room), min(len(words), last + self.lengths[item] + room)
                start = i


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Smith-Waterman score of a passage as a share of a full match, and where the best alignment ends."""
    steps = np.arange(len(passage) + 1) * -GAP
    row = np.zeros(len(passage) + 1, dtype=np.int64)
    best, end = 0, 0
    for word in item:
        open_ = np.maximum(row + GAP, 0)
        open_[1:] = np.maximum(open_[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(open_ + steps) - steps  # gaps along the passage
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best / (MATCH * len(item)), end


def most_score(item: set[int], length: int, passage: list[int]) -> float:
    """No alignment of a passage with an item of ``length`` words scores more than this."""
    return sum(word in item for word in passage) / length


def find_copies(
    docs: DataFrame, benchmark: DataFrame, folder: str, min_score: float = 0.5, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Documents that contain a copy of a benchmark item: ``doc_id``, ``item_id``, ``score``, ``last_word``.

    One row per document and item, with the best passage: its share of a full
    match, from ``min_score`` to 1, and the position of its last matched word.
    Null and empty texts contain nothing; items of fewer than four words are too
    short to tell a copy and are not searched. Repeated ids share one row; a null
    id is reported as null. An empty table on either side gives no rows.
    """
    items = stored(
        benchmark.select(F.col(item_key).alias("item_id"), plain_words(F.col(item_text)).alias("words")).filter(F.size("words") >= SEED).withColumn("part", F.xxhash64("item_id", "words")), folder + "/items"
    )
    blocks = max(1, math.ceil((items.agg(F.sum(F.size("words"))).first()[0] or 0) / BLOCK_WORDS))
    words = docs.select(F.col(key).alias("doc_id"), plain_words(F.col(text)).alias("words"))
    found = None
    for block in range(blocks):
        part = items.filter(F.pmod("part", F.lit(blocks)) == block).orderBy("item_id", "part").collect()
        one = _find_in_block(words, [np.array(r["words"], dtype=np.int64) for r in part], f"{folder}/block-{block}", min_score)
        names = docs.sparkSession.createDataFrame([(i, r["item_id"]) for i, r in enumerate(part)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        one = one.join(names, "item")
        found = one if found is None else found.unionByName(one)
    best = found.groupBy("doc_id", "item_id").agg(F.max(F.struct("score", "last_word")).alias("best"))
    return best.select("doc_id", "item_id", "best.score", "best.last_word")


def _find_in_block(docs: DataFrame, items: list[np.ndarray], folder: str, min_score: float) -> DataFrame:
    key_type = docs.schema["doc_id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds, known = Seeds(items), [set(x.tolist()) for x in items]
        for batch in batches:
            column = batch.column("words")
            flat, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
            out = []
            for i in range(len(batch)):
                for item, a, b in seeds.passages(flat[ends[i] : ends[i + 1]]):
                    words = flat[ends[i] + a : ends[i] + b]
                    if most_score(known[item], len(items[item]), words.tolist()) >= min_score:
                        out.append((i, item, a, words))
            types = (pa.int32(), pa.int64(), pa.list_(pa.int64()))
            columns = [pa.array([x[k] for x in out], t) for k, t in enumerate(types, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array([x[0] for x in out], pa.int64())), *columns], names=["doc_id", "item", "start", "words"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, scores, last = [], [], []
            for i, (item, start, words) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("item", "start", "words")), strict=True)):
                share, end = align(items[item], np.array(words, dtype=np.int64))
                if share >= min_score:
                    keep.append(i)
                    scores.append(share)
                    last.append(start + end - 1)
            at = pa.array(keep, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(at), batch.column("item").take(at), pa.array(scores, pa.float64()), pa.array(last, pa.int64())], names=["doc_id", "item", "score", "last_word"]
            )

    passages = stored(docs.mapInArrow(search, f"doc_id {key_type}, item int, start long, words array<long>"), folder)
    return passages.mapInArrow(score, f"doc_id {key_type}, item int, score double, last_word long")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the score of the copy."""
    docs, benchmark = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_copies(docs, benchmark, run_folder(spark, "decontamination"))


def without_copies(docs: DataFrame, benchmark: DataFrame, folder: str, text: str = "text", **options: object) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    hashed = docs.select(F.xxhash64(docs[text]).alias("_hash"), docs[text].alias("_text"))
    found = find_copies(hashed, benchmark, folder, key="_hash", text="_text", **options).select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(found, F.xxhash64(docs[text]) == found["_found"], "left_anti")
