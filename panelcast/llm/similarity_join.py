"""Joining texts whose word n-gram sets are alike, by MinHash banding.

A text becomes the set of its n-grams of words, hashed to 64 bits. MinHash
signatures, cut into bands, bring similar sets into common buckets; the numbers
of bands and rows follow from the wanted recall. Texts that are connected
through buckets form a block, and inside its block every text is compared with
every other on the full sets. Comparisons happen inside tasks and give counts
and classes, so no pairs are written out, however large a group of copies is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components
from panelcast.llm.runs import run_folder, stored, word_hashes

#: One block pair in a task holds at most about so many n-grams and texts per side.
MOST_GRAMS, MOST_TEXTS = 1_000_000, 2_000
#: Ids of texts to compare are marked in a map of so many bits, as a power of two (16 MB).
MARK_BITS = 27


def choose_bands(similarity: float, recall: float, rows: int = 6) -> tuple[int, int]:
    """Bands and rows per band so that two sets of this similarity share a bucket with probability ``recall``."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows))), rows


def gram_set(words: np.ndarray, n: int) -> np.ndarray:
    """The distinct n-grams of a text, sorted; a shorter text is one gram, no words are none."""
    if not len(words):
        return np.zeros(0, dtype=np.uint64)
    h = words.view(np.uint64)
    n = min(n, len(h))
    out = np.zeros(len(h) - n + 1, dtype=np.uint64)
    for i in range(n):
        out = (out ^ h[i : i + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out)


def band_hashes(grams: np.ndarray, factors: np.ndarray, bands: int) -> np.ndarray:
    """One hash per band of the MinHash signature."""
    low = np.full(len(factors), 2**64 - 1, dtype=np.uint64)
    for i in range(0, len(grams), 1024):
        low = np.minimum(low, (grams[i : i + 1024, None] * factors).min(axis=0))
    out = np.zeros(bands, dtype=np.uint64)
    for row in low.reshape(bands, -1).T:
        out = (out ^ row) * np.uint64(0xBF58476D1CE4E5B9)
        out ^= out >> np.uint64(31)
    return out.view(np.int64)


def hashed_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """(id, word hashes) of each row of (id, words)."""
    for batch in batches:
        column = batch.column("words")
        flat, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
        for i, key in enumerate(batch.column("id").to_pylist()):
            yield key, flat[ends[i] : ends[i + 1]]


def alike(own: list[np.ndarray], other: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which sets of ``own`` (rows) and ``other`` (columns) have at least this Jaccard similarity."""
    sizes = [np.array([len(s) for s in side]) for side in (own, other)]
    values, codes = np.unique(np.concatenate(own + other), return_inverse=True)
    owner = np.repeat(np.arange(len(own) + len(other)), np.concatenate(sizes))
    mine = owner < len(own)
    # only n-grams on both sides can add to an intersection
    common = np.zeros(len(values), dtype=bool)
    common[codes[mine]] = True
    there = np.zeros(len(values), dtype=bool)
    there[codes[~mine]] = True
    common &= there
    column = np.cumsum(common) - 1
    keep = common[codes]
    owner, code = owner[keep], column[codes[keep]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    shared = np.zeros((len(own), len(other)), dtype=np.float32)
    width = 4096
    for start in range(0, int(common.sum()), width):
        a, b = np.searchsorted(code, [start, start + width])
        part = np.zeros((len(own) + len(other), width), dtype=np.float32)
        part[owner[a:b], code[a:b] - start] = 1
        shared += part[: len(own)] @ part[len(own) :].T
    return shared >= similarity * (sizes[0][:, None] + sizes[1] - shared) - 1e-6


def least_linked(links: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The least id that each row can reach over symmetric links."""
    label = ids.copy()
    while True:
        new = np.array([label[row].min(initial=own) for row, own in zip(links, label, strict=True)])
        if (new == label).all():
            return label
        label = new


def perhaps_among(ids: DataFrame, bits: int = MARK_BITS) -> Callable[[Column], Column]:
    """A test that every id of ``ids`` (one column) passes, and of other ids few, while ``ids`` are few against 2**``bits``.

    Each id marks one bit of a map of fixed size. The more ids there are, the
    more others pass too, so an exact join has to follow.
    """
    place = F.col(ids.columns[0]).bitwiseAND(2**bits - 1)
    marks = ids.select(F.shiftright(place, 6).alias("at"), F.expr(f"shiftleft(1L, cast({ids.columns[0]} & 63 as int))").alias("mark"))
    rows = marks.groupBy("at").agg(F.bit_or("mark").alias("marks")).toArrow()
    full = np.zeros(2 ** (bits - 6), dtype=np.uint64)
    full[rows["at"].to_numpy()] = rows["marks"].to_numpy().view(np.uint64)
    known = ids.sparkSession.sparkContext.broadcast(full)

    @F.pandas_udf("boolean")
    def passes(column: pd.Series) -> pd.Series:
        at = column.to_numpy().view(np.uint64) & np.uint64(2**bits - 1)
        return pd.Series((known.value[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool))

    return passes


def similar_texts(
    docs: DataFrame, folder: str, similarity: float = 0.8, recall: float = 0.9999, n: int = 5, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``class_id`` and ``n_links``.

    Two texts are linked if their sets of word n-grams have a Jaccard
    similarity of at least ``similarity``. A class is what links connect; its id
    is the least ``doc_id`` in it. ``n_links`` counts the other rows that a row
    is linked to, equal texts included. Words are as written, split at white
    space. Null texts and texts without words link to nothing and keep a class
    of their own. Rows with a null id count as partners; their class is null
    if it has no other id. Rows that repeat an id share its class.
    """
    bands, rows = choose_bands(similarity, recall)
    factors = np.random.default_rng(11).integers(0, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i, words in hashed_words([batch]):
                grams = gram_set(words, n)
                out.append((i, int(np.bitwise_xor.reduce(grams * (grams >> np.uint64(7) | np.uint64(1))).view(np.int64)) if len(grams) else None, len(grams), band_hashes(grams, factors, bands) if len(grams) else None))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())), strict=True)] if out else [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))],
                names=["id", "set_hash", "n_grams", "bands"],
            )

    rows_in = docs.select(docs[key].cast("long").alias("doc_id"), F.coalesce(docs[text], F.lit("")).alias("text"))
    # equal texts are one text from here on; its id is made of the text, so that ids of documents need not be unique
    texts = rows_in.select(F.xxhash64("text").alias("id"), "doc_id", "text")
    owners = stored(texts.select("id", "doc_id"), folder + "/owners")
    signed = stored(texts.select("id", word_hashes(F.col("text")).alias("words")).mapInArrow(sign, "id long, set_hash long, n_grams long, bands array<long>"), folder + "/signed")
    # texts with equal sets are one set
    sets = stored(
        signed.filter("set_hash is not null").groupBy("set_hash", "n_grams").agg(F.min("id").alias("set_id"), F.count("*").alias("copies"), F.min("bands").alias("bands")), folder + "/sets"
    )
    member = signed.select("id", "set_hash", "n_grams").distinct().join(sets.select("set_hash", "n_grams", "set_id"), ["set_hash", "n_grams"]).select("id", "set_id")
    buckets = sets.select("set_id", "n_grams", F.posexplode("bands").alias("band", "hash"))
    first = buckets.groupBy("band", "hash").agg(F.min("set_id").alias("b"), F.count("*").alias("n")).filter("n > 1").drop("n")
    edges = buckets.join(first, ["band", "hash"]).filter("set_id <> b").select(F.col("set_id").alias("a"), "b")
    block = connected_components(edges, folder + "/blocks").withColumnRenamed("node", "set_id")
    block = stored(block.join(sets.select("set_id", "n_grams", "copies"), "set_id"), folder + "/block")
    # most texts share no bucket with any other; they are left out before the rest is shuffled
    wanted = perhaps_among(block.select("set_id"))
    parts = F.greatest(F.ceil(F.sum("n_grams") / MOST_GRAMS), F.ceil(F.count("*") / MOST_TEXTS)).cast("int")
    block = block.join(block.groupBy("component").agg(parts.alias("parts")), "component").withColumn("part", F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int"))
    # a part meets every part of its block once: (low, high)
    meets = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.struct(F.least(p, "part").alias("low"), F.greatest(p, "part").alias("high")))
    placed = block.select("set_id", "component", "part", "copies", F.explode(meets).alias("pair"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        low = group["part"] == group["low"]
        same = bool(low.all()) and group["low"].iloc[0] == group["high"].iloc[0]
        a, b = (group, group) if same else (group[low], group[~low])
        if a.empty or b.empty:
            return pd.DataFrame({"set_id": [], "root": [], "partners": []})
        sets_a, sets_b = ([gram_set(np.asarray(w), n) for w in side["words"]] for side in (a, b))
        near = alike(sets_a, sets_b, similarity)
        ids_a, ids_b = a["set_id"].to_numpy(), b["set_id"].to_numpy()
        if same:
            links, ids, partners = near, ids_a, near @ a["copies"].to_numpy()
        else:
            none = np.zeros((len(a), len(a)), dtype=bool), np.zeros((len(b), len(b)), dtype=bool)
            links, ids = np.block([[none[0], near], [near.T, none[1]]]), np.concatenate([ids_a, ids_b])
            partners = np.concatenate([near @ b["copies"].to_numpy(), near.T @ a["copies"].to_numpy()])
        return pd.DataFrame({"set_id": ids, "root": least_linked(links, ids), "partners": partners})

    words = texts.select("id", "text").filter(wanted(F.col("id"))).groupBy("id").agg(F.first("text").alias("text"))
    grouped = placed.join(words, F.col("set_id") == F.col("id")).select("set_id", "component", "part", "copies", "pair.low", "pair.high", word_hashes(F.col("text")).alias("words"))
    linked = stored(grouped.groupBy("component", "low", "high").applyInPandas(compare, "set_id long, root long, partners long"), folder + "/linked")
    classes = connected_components(linked.select(F.col("set_id").alias("a"), F.col("root").alias("b")), folder + "/classes")
    partners = linked.groupBy("set_id").agg(F.sum("partners").alias("partners"))
    found = (
        member.join(sets.select("set_id", "copies"), "set_id")
        .join(partners, "set_id", "left")
        .join(classes.withColumnRenamed("node", "set_id"), "set_id", "left")
        .select("id", F.coalesce("component", "set_id").alias("class"), (F.coalesce("partners", "copies") - 1).alias("n_links"))
    )
    with_class = owners.join(found, "id", "left")
    least = with_class.filter("class is not null").groupBy("class").agg(F.min("doc_id").alias("class_id"))
    return with_class.join(least, "class", "left").select(
        "doc_id", F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of links of every document."""
    return similar_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), run_folder(spark, "similarity_join"))


def keep_one_of_each(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, with one of every class of similar texts."""
    row = "_row_of_similar_texts"
    keyed = docs.withColumn(row, F.xxhash64(docs[key], docs[text]))
    classes = similar_texts(keyed.select(row, text), folder, key=row, text=text)
    first = classes.filter("doc_id = class_id").select(F.col("doc_id").alias(row)).distinct()
    return keyed.join(first, row, "left_semi").dropDuplicates([row]).select(*docs.columns)
