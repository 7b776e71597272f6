"""Mixing sources to target weights by weighted fair queueing.

Every source gets a share of the total size in proportion to its weight. The
documents of a source stand in a random but repeatable order, and each gets a
virtual finish time: the words of its source up to and including it, divided
by the source's target. Sorting all documents by that time interleaves the
sources at their target rates; the mix is the front of that order, cut where
the total budget is used up. A source whose target exceeds its size goes round
again, up to ``most_repeats`` times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.runs import WORD, run_folder, stored

WEIGHTS = (5, 2, 1)
#: About how many rows share one slot of an order that is cumulated in two levels.
ROWS_PER_SLOT = 10_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = 3) -> DataFrame:
    """Per source of ``sizes`` (source, size): its number, size and target.

    Sources in code point order, null last, take the weights in turn. Targets
    add up to the total size. None exceeds ``most_repeats`` times its source's
    size: the excess goes to the other sources by weight. With sources in order
    of their cap per unit of weight, those at their cap come first. Whatever
    number of them is assumed, sharing the rest gives at most the right level of
    target per unit of weight, and the right number gives it exactly; so the
    highest of these levels is the right one.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    rest = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    all_rows = by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(every))
        .withColumn("weight", F.get(F.array(*map(F.lit, weights)), (F.col("source_no") - 1) % len(weights)))
        .withColumn("cap", most_repeats * F.col("source_size"))
        .withColumn("level", (F.sum("source_size").over(all_rows) - F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, Window.currentRow)) + F.col("cap")) / F.sum("weight").over(rest))
        .withColumn("level", F.max("level").over(all_rows))
        .withColumn("target", F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")))
        .select("source", "source_no", "source_size", "target")
    )


def running_total(df: DataFrame, groups: list[str], slot: str, order: list[str], value: str, name: str) -> DataFrame:
    """Adds the running total of ``value`` by group in order of (``slot``, ``order``).

    Totals of whole slots are cumulated first, then rows inside their slot, so
    that a group of any size spreads over many tasks.
    """
    before = Window.partitionBy(*groups).orderBy(slot).rowsBetween(Window.unboundedPreceding, -1)
    offsets = df.groupBy(*groups, slot).agg(F.sum(value).alias("_sum")).select(*groups, slot, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*groups, slot).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn("_inside", F.sum(value).over(inside)).join(offsets, [*groups, slot]).withColumn(name, F.col("_before") + F.col("_inside")).drop("_before", "_inside")


def mix_sources(
    docs: DataFrame,
    folder: str,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    most_repeats: int = 3,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document.

    One row per distinct document (key, source and text): ``doc_id``,
    ``source``, ``text_hash``, ``rows`` (how many equal rows the table has),
    ``size`` in words, ``source_size``, ``target`` (the source's) and
    ``copies`` (how often each of those rows is taken, 0 to ``most_repeats``).
    Null is a source of its own. Texts that are null or have no words have size
    0 and are never taken. Equal rows share their fate. The order depends on the
    rows and the seed only, so reruns agree. An empty table gives no rows.
    """
    units = (
        docs.select(F.col(key).alias("doc_id"), F.col(source).cast("string").alias("source"), F.xxhash64(text).alias("text_hash"), F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("long").alias("size"))
        .groupBy("doc_id", "source", "text_hash", "size")
        .agg(F.count("*").alias("rows"))
        .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "source", "text_hash"))
    )
    units = stored(units, folder + "/sizes")
    targets = stored(source_targets(units.select("source", (F.col("size") * F.col("rows")).alias("size")), weights, most_repeats), folder + "/targets")
    slots = 1 + units.count() // ROWS_PER_SLOT
    u, t = units.alias("u"), targets.alias("t")
    queued = (
        u.join(t, F.col("u.source").eqNullSafe(F.col("t.source")))
        .select("u.*", "source_no", "source_size", "target")
        .withColumn("words", F.col("size") * F.col("rows"))
        .withColumn("slot", F.pmod("draw", F.lit(slots)))
    )
    unit = ["doc_id", "source", "text_hash", "rows", "size", "source_size", "target"]
    served = running_total(queued, ["source_no"], "slot", ["draw", "doc_id", "text_hash"], "words", "served")
    rounds = F.filter(F.sequence(F.lit(0), F.lit(most_repeats - 1)), lambda r: (F.col("words") > 0) & (r * F.col("source_size") + F.col("served") - F.col("words") < F.col("target")))
    finish = (F.col("round") * F.col("source_size") + F.col("served")) / F.col("target")
    turns = served.withColumn("round", F.explode_outer(rounds)).withColumn("finish", finish).withColumn("time_slot", _time_slot(F.col("finish"), slots))
    # rows that have no turn left keep a null time and add nothing
    turns = turns.withColumn("taken_words", F.when(F.col("finish").isNotNull(), F.col("words")).otherwise(0)).withColumn("time_slot", F.coalesce("time_slot", F.pmod("draw", F.lit(slots))))
    order = ["finish", "source_no", "draw", "doc_id", "text_hash"]
    total = targets.agg(F.coalesce(F.sum("source_size"), F.lit(0)).alias("budget"))
    budget = total.first()["budget"]
    in_order = running_total(turns, [], "time_slot", order, "taken_words", "position")
    taken = F.col("finish").isNotNull() & (F.col("position") <= budget)
    return in_order.groupBy(*unit).agg(F.count_if(taken).alias("copies"))


def _time_slot(finish: Column, slots: int) -> Column:
    """Equal spans of virtual time hold about equally many words; late finishers share the last slot."""
    return F.least(F.floor(finish * slots), F.lit(slots)).cast("long")


def take_mix(docs: DataFrame, folder: str, **options: object) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it is taken, with all their columns."""
    key, text, source = (options.get(k, v) for k, v in (("key", "doc_id"), ("text", "text"), ("source", "source")))
    each = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")
    taken = mix_sources(docs, folder, **options).filter("copies > 0").select("doc_id", "source", "text_hash", each).select(F.struct("*").alias("taken"))
    of = taken["taken"]
    same = docs[key].eqNullSafe(of["doc_id"]) & docs[source].eqNullSafe(of["source"]) & (F.xxhash64(docs[text]) == of["text_hash"])
    return docs.join(taken, same).select(*[docs[c] for c in docs.columns])


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes from it."""
    plan = mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"), run_folder(spark, "mixing"))
    return plan.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int")))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
