"""Where jobs keep their stored tables, and how they write them.

Stored tables live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so every executor sees them and they survive the
loss of any one machine. Only a local session without that setting gets a
fresh private folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A local
    session without one gets a new folder under the system temp directory; a
    cluster session without one is an error, since a machine-local folder is
    not visible to executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or _LOCAL_ROOTS.get(sc.applicationId)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        # spark.checkpoint.dir cannot change at run time; remember this session's folder.
        root = _LOCAL_ROOTS.setdefault(sc.applicationId, tempfile.mkdtemp(prefix="panelcast-"))
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "lineage"))
    return root


def job_folder(spark: SparkSession, job: str, source: str | None = None) -> str:
    """Folder of one job's stored tables, kept apart per input folder."""
    parts = [shared_root(spark), "panelcast", job]
    if source:
        whole = source if "://" in source else os.path.abspath(source)
        name = re.sub(r"[^A-Za-z0-9_.-]+", "_", os.path.basename(os.path.normpath(source)))
        parts.append(f"{name}-{hashlib.sha256(whole.rstrip('/').encode()).hexdigest()[:16]}")
    return os.path.join(*parts)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace a whole stored table. The commit protocol makes the swap all or nothing."""
    df.write.mode("overwrite").format(fmt).save(path)


def write_partitions(df: DataFrame, path: str, by: list[str], fmt: str = "parquet") -> None:
    """Replace only the partitions present in ``df``; others stay as stored.

    Rerunning after an interrupted write rewrites the same partitions, so the
    stored table ends as after one clean run.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .format(fmt)
        .save(path)
    )


def read_stored(spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_if_present(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored table at ``path``, or an empty one if nothing was stored yet."""
    try:
        df = read_stored(spark, path, schema)
        df.limit(1).collect()
        return df
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
