"""What each filter of a chain removes, in whatever order the filters run.

Every document fails some subset of the filters. Counted by that subset, a part
of the corpus has at most 2^k cells, and any order of the filters can be told
from how many documents survive each subset of them. A Gray code visits the
subsets so that one filter is switched at a time: each cell counts the active
filters that it fails, and only cells whose count leaves or reaches zero change
the running number of survivors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.runs import run_folder, stored

#: Few words, few different words, many capitals, symbols, repeated text: bits 0 to 4 of a document's failures.
FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"

STEPS = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


def text_failures(text: bytes, n_chars: int) -> int:
    """Bits of the filters that a text fails by itself. Words are split at ASCII white space, case counts."""
    words = text.split()
    return (
        (len(words) < 100)
        | (100 * len(set(words)) < 80 * len(words)) << 1
        | (100 * (len(text) - len(text.translate(None, CAPITALS))) > 10 * n_chars) << 2
        | (len(text.translate(None, SYMBOLS)) < len(text)) << 3
    )


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        lengths = pc.utf8_length(texts).to_pylist()
        raw = [t.as_buffer().to_pybytes() for t in texts]
        fails = pa.array([text_failures(t, n) for t, n in zip(raw, lengths, strict=True)], pa.int32())
        digests = pa.array([hashlib.sha256(t).digest() for t in raw], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), fails, digests], names=["doc_id", "part", "fails", "digest"])


def failed_filters(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """Which filters each row of ``docs`` fails: (doc_id, part, fails), one bit per filter.

    Null counts as an empty text and as the part ''. A text is a repeat if a row
    with a smaller key has the same, in any part. Rows without a key are
    neither repeats nor originals. Other columns are ignored.
    """
    rows = docs.select(docs[key].alias("doc_id"), F.coalesce(docs[part].cast("string"), F.lit("")).alias("part"), F.coalesce(docs[text], F.lit("")).alias("text"))
    judged = stored(rows.mapInArrow(_judge, "doc_id long, part string, fails int, digest binary"), folder + "/judged")
    # joined by key and not by text, so that many copies of one text spread over all tasks
    originals = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_original", F.lit(True))
    repeated = F.col("is_original").isNull() & F.col("doc_id").isNotNull()
    return judged.join(originals, ["doc_id", "digest"], "left").select("doc_id", "part", (F.col("fails") + F.when(repeated, REPEATED).otherwise(0)).alias("fails"))


def surviving(masks: np.ndarray, values: np.ndarray, n_filters: int) -> np.ndarray:
    """For every subset of the filters, the sum of ``values`` over the cells that fail none of it."""
    states = np.zeros((2**n_filters, values.shape[1]), dtype=np.int64)
    failing = np.zeros(len(masks), dtype=np.int64)
    active, left = 0, values.sum(axis=0)
    states[0] = left
    for i in range(1, 2**n_filters):
        switched = i & -i
        hit = (masks & switched) > 0
        if active & switched:
            failing -= hit
            left = left + values[hit & (failing == 0)].sum(axis=0)
        else:
            left = left - values[hit & (failing == 0)].sum(axis=0)
            failing += hit
        active ^= switched
        states[active] = left
    return states


def audit_part(cells: pd.DataFrame) -> pd.DataFrame:
    """Every step of every order of the filters over the cells of one part."""
    masks = cells["fails"].to_numpy()
    values = cells[["rows", "good", "toxic"]].to_numpy(dtype=np.int64)
    states = surviving(masks, values, len(FILTERS))
    failed = [int(values[(masks >> f) & 1 > 0, 0].sum()) for f in range(len(FILTERS))]
    alone = [int(values[masks == 1 << f, 0].sum()) for f in range(len(FILTERS))]
    steps, shares = [], [0] * len(FILTERS)
    for order in permutations(range(len(FILTERS))):
        name, active = "".join(FILTERS[f] for f in order), 0
        for step, f in enumerate(order, 1):
            before, active = states[active], active | 1 << f
            removed, good, toxic = (before - states[active]).tolist()
            shares[f] += removed
            steps.append((name, step, int(states[active][0]), removed, failed[f] - removed, alone[f], good, toxic, f))
    out = pd.DataFrame(steps, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "f"])
    out["shapley"] = out.pop("f").map(dict(enumerate(shares)))
    out.insert(0, "part", cells["part"].iloc[0])
    return out


def audit_filters(docs: DataFrame, labels: DataFrame, folder: str, **columns: str) -> DataFrame:
    """For each part and each order of the filters, what every step keeps, removes and loses.

    ``labels`` (doc_id, quality, toxic) says which documents are good or toxic; a
    document without a label, or with a null one, is neither, and of several
    labels one that says so is enough. ``redundant`` counts documents that fail
    the filter but went earlier, ``unique_fails`` those that fail no other, and
    ``shapley`` adds up what the filter removes over all orders. Columns of
    ``docs`` are named as for ``failed_filters``. An empty table gives no rows.
    """
    failed = failed_filters(docs, folder, **columns)
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    cells = failed.join(marks, "doc_id", "left").groupBy("part", "fails").agg(
        F.count("*").alias("rows"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")]
    )
    return cells.groupBy("part").applyInPandas(audit_part, STEPS)


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit by language over the documents and their labels."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    return audit_filters(docs, labels, run_folder(spark, "filter_audit"))
