"""Placing documents on shards by a weighted hash tree.

The shards hang in racks, the racks in regions. A document walks down the tree:
on each level every child draws a number from the document's key, made smaller
by its weight, and the least draw wins. A child's draw does not depend on its
siblings. If a weight changes, documents therefore move only into or out of the
subtree that it belongs to; a shard that joins as a region of its own takes
documents from everywhere and moves none between the others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.mixing import ROWS_PER_SLOT, running_total
from panelcast.llm.runs import let, run_folder, stored


@dataclass(frozen=True)
class Node:
    """A region, a rack or a shard. ``number`` tells it from its siblings and names a shard; only shards state a weight."""

    number: int
    children: tuple[Node, ...] = ()
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def even_tree(regions: int = 3, racks: int = 2, shards: int = 4) -> tuple[Node, ...]:
    """Regions of equal racks of equal shards, the shards numbered from 0."""
    return tuple(
        Node(r, tuple(Node(k, tuple(Node((r * racks + k) * shards + s) for s in range(shards))) for k in range(racks))) for r in range(regions)
    )


def with_shard(tree: tuple[Node, ...], number: int, weight: float = 1.0) -> tuple[Node, ...]:
    """The tree with one more shard, in a region of its own."""
    return (*tree, Node(1 + max((r.number for r in tree), default=-1), (Node(0, (Node(number, own_weight=weight),)),)))


def _least_draw(children: Column, key: Column, level: int) -> Column:
    """The child with the least draw. Draws are exponential with the child's weight as rate, so a child wins in proportion to it."""

    def drawn(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(level), child["number"]), 11) + F.lit(0.5)) / F.lit(2.0**53)
        return F.struct((-F.ln(uniform) / child["weight"]).alias("draw"), child.alias("child"))

    return F.array_min(F.transform(children, drawn))["child"]


def _literal(nodes: tuple[Node, ...]) -> Column:
    """Sibling nodes of positive weight, with all below them, as a constant column."""

    def constant(node: Node) -> Column:
        below = [_literal(node.children).alias("children")] if node.children else []
        return F.struct(F.lit(node.number).alias("number"), F.lit(float(node.weight)).alias("weight"), *below)

    return F.array(*[constant(n) for n in nodes if n.weight > 0])


def shard_of(key: Column, tree: tuple[Node, ...]) -> Column:
    """The shard that a key belongs to: region first, then rack, then shard."""

    def within(region: Column) -> Column:
        return let(_least_draw(region["children"], key, 2), lambda rack: _least_draw(rack["children"], key, 3))

    return let(_least_draw(_literal(tree), key, 1), within)["number"]


def place_documents(docs: DataFrame, tree: tuple[Node, ...], folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Shard and slot of every row of ``docs``.

    Returns ``doc_id``, ``size`` (bytes of the text in UTF-8 and 8 for the key),
    ``text_crc32``, ``shard`` and ``slot``. Slots number the rows of a shard from 0
    without gaps; rows that are equal in key and text take neighbouring slots. A
    null text has no bytes. Rows of one key share a shard, null keys included.
    The shard depends on the key and the tree alone. Other columns are ignored.
    """
    body = F.coalesce(docs[text], F.lit(""))
    rows = docs.select(docs[key].alias("doc_id"), (F.octet_length(body) + F.lit(8)).cast("long").alias("size"), F.crc32(body).alias("text_crc32"))
    placed = stored(rows.withColumn("shard", shard_of(F.col("doc_id"), tree)), folder + "/placed")
    units = placed.groupBy(*placed.columns).agg(F.count("*").alias("rows"))
    stretches = 1 + placed.count() // ROWS_PER_SLOT
    order = F.xxhash64(F.lit(5), "doc_id", "size", "text_crc32")
    placed_upto = running_total(
        units.withColumn("order", order).withColumn("stretch", F.pmod("order", F.lit(stretches))), ["shard"], "stretch", ["order", "doc_id", "size", "text_crc32"], "rows", "upto"
    )
    slots = F.explode(F.sequence(F.col("upto") - F.col("rows"), F.col("upto") - 1))
    return placed_upto.select(*placed.columns, slots.alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document on one of 24 shards, and where it would lie with one shard more."""
    tree = even_tree()
    placed = place_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), tree, run_folder(spark, "sharding"))
    grown = shard_of(F.col("doc_id"), with_shard(tree, 24))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown.alias("grown_shard"))
