"""Stored intermediate results, and small helpers for column expressions."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.sources.store import shared_root

#: A word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder, shared by the whole cluster, for what one run of a job stores."""
    return os.path.join(shared_root(spark), "panelcast-llm", job, uuid.uuid4().hex)


def stored(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet and return the written table: cuts lineage, survives lost executors."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def word_hashes(text: Column) -> Column:
    """64-bit hashes of the words of a text, in order; null counts as no words."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))
