"""Personal data in texts: by form, and by the words that announce it.

Mail and IP addresses, card and phone numbers are found by their form. They
are the seeds of a second search. The words before a seed make a pattern; what
else follows the same words is an instance of it. Seeds and instances are whole
identifiers, also where blanks part their groups of digits. Patterns and instances form a
graph on which confidence spreads in rounds: a pattern is as good as the share
of its instances that are believed, an instance as good as its best pattern.
Instances of good patterns that no form covers are new finds.

Everything is built from column expressions, joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.runs import let, run_folder, stored

# Forms, leftmost and non-overlapping. Repeats give nothing back, since nothing
# follows that could need it, and a search starts at the first sign of a run, so
# that long runs without a match take linear time.
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(FORMS)
#: A word with a digit or an at sign: what can be an identifier.
CANDIDATE = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
#: Words of an identifier written in groups, as in (303) 555-0188: any but the last, and any but the first.
GROUP, NEXT_GROUP = r"^(?:[^0-9@]*[^\p{L}0-9@])?[0-9](?:[0-9().-]*[0-9)])?$", r"^\(?[0-9][0-9().-]*\p{P}*$"
IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def matches(text: Column, pattern: str) -> Column:
    """Matches with ``value``, ``start`` and ``end`` in code points and the text ``before`` back to the last match."""

    def place(found: Column, between: Column) -> Column:
        none = F.array().cast("array<struct<value:string,start:int,end:int,before:string>>")
        zero = F.struct(F.lit(0).alias("at"), none.alias("out"))

        def step(a: Column, m: Column) -> Column:
            start = a["at"] + F.length(m["before"])
            end = start + F.length(m["value"])
            return F.struct(end.alias("at"), F.concat(a["out"], F.array(F.struct(m["value"].alias("value"), start.alias("start"), end.alias("end"), m["before"].alias("before")))).alias("out"))

        pairs = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda v, b: F.struct(v.alias("value"), b.alias("before")))
        return F.aggregate(pairs, zero, step)["out"]

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: place(found, F.split(text, pattern, -1)))


def luhn(digits: Column) -> Column:
    """Whether the check digit of a number is right."""
    signs = F.split(F.reverse(digits), "")
    values = F.transform(F.filter(signs, lambda c: c != ""), lambda c, i: let(c.cast("int") * (1 + i % 2), lambda v: F.when(v > 9, v - 9).otherwise(v)))
    return F.aggregate(values, F.lit(0), lambda a, v: a + v) % 10 == 0


def holds(kind: str, value: Column) -> Column:
    """What a match of a form must meet besides."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), luhn(digits)).otherwise(False)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, by kind as listed above, then by start."""
    order = F.array_sort(F.transform(spans, lambda s: F.struct(F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("k"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(order, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def joined_groups(candidates: Column, base: Column) -> Column:
    """Candidates as ``value``, ``start``, ``end``, ``before``, ``seed`` (the span of ``base`` that starts in it) and ``covered``.

    Neighbouring groups of digits that no span covers are one candidate.
    """

    def mark(c: Column) -> Column:
        seed = F.get(F.filter(base, lambda s: (s["start"] >= c["start"]) & (s["start"] < c["end"])), F.lit(0))
        covered = F.exists(base, lambda s: (s["start"] < c["end"]) & (s["end"] > c["start"]))
        return F.struct(c["value"].alias("value"), c["start"].alias("start"), c["end"].alias("end"), c["before"].alias("before"), seed.alias("seed"), covered.alias("covered"))

    def join(marked: Column) -> Column:
        def goes_on(c: Column, i: Column) -> Column:
            last = F.get(marked, i - 1)
            return ~c["covered"] & ~last["covered"] & c["before"].rlike(r"^[\x20\t]{1,79}$") & c["value"].rlike(NEXT_GROUP) & last["value"].rlike(GROUP)

        def run(heads: Column) -> Column:
            def one(i: Column, k: Column) -> Column:
                head, after = F.get(marked, i), F.coalesce(F.get(heads, k + 1), F.size(marked))
                value = F.array_join(F.transform(F.slice(marked, i + 1, after - i), lambda c: c["value"]), " ")
                return F.struct(value.alias("value"), head["start"].alias("start"), F.get(marked, after - 1)["end"].alias("end"), *[head[x].alias(x) for x in ("before", "seed", "covered")])

            return F.transform(heads, one)

        return let(F.filter(F.transform(marked, lambda c, i: F.when((i > 0) & goes_on(c, i), -1).otherwise(i)), lambda i: i >= 0), run)

    return let(F.transform(candidates, mark), join)


def spread_confidence(edges: DataFrame, folder: str, rounds: int, min_confidence: float, min_seeds: int) -> DataFrame:
    """Good patterns: (context, kind, confidence), from distinct edges (context, value, seed)."""
    seeds = edges.filter("seed is not null").select("value", F.col("seed").alias("kind"), F.lit(1.0).alias("belief")).distinct()
    size = edges.groupBy("context").agg(F.count("*").alias("n"))
    beliefs = seeds
    for number in range(rounds):
        support = edges.join(beliefs, "value").groupBy("context", "kind").agg(F.sum("belief").alias("s"), F.count_if(F.col("seed") == F.col("kind")).alias("seeds"))
        good = support.filter(F.col("seeds") >= min_seeds).join(size, "context").withColumn("confidence", F.col("s") / (F.col("n") + 1)).filter(F.col("confidence") >= min_confidence)
        patterns = stored(good.select("context", "kind", "confidence"), f"{folder}/patterns-{number}")
        reached = edges.join(patterns, "context").select("value", "kind", F.col("confidence").alias("belief"))
        beliefs = seeds.unionByName(reached).groupBy("value", "kind").agg(F.max("belief").alias("belief"))
    return patterns


def find_personal_data(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text", rounds: int = 3, min_confidence: float = 0.6, min_seeds: int = 5) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``base`` (spans found by form) and ``added`` (found by context).

    A span has ``kind``, ``start`` and ``end`` (code points, end exclusive).
    Patterns are the one or two words before an identifier, without case. One
    needs ``min_seeds`` different seeds and ``min_confidence``. Null and empty
    texts have no spans. Equal rows get equal spans; an empty table gives none.
    """
    rows = docs.select(docs[key].alias("doc_id"), F.coalesce(docs[text], F.lit("")).alias("text"))
    none = F.array().cast("array<struct<value:string,start:int,end:int,before:string>>")
    possible = {"email": F.contains("text", F.lit("@")), "phone": F.contains("text", F.lit("+"))}
    digit = F.col("text").rlike("[0-9]")

    def spans_of(kind: str) -> Column:
        found = F.when(possible.get(kind, digit), matches(F.col("text"), FORMS[kind])).otherwise(none)
        return F.transform(F.filter(found, lambda m: holds(kind, m["value"])), lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value")))

    candidates = F.when(F.col("text").rlike("[0-9@]"), matches(F.col("text"), CANDIDATE)).otherwise(none)
    # only the end of what stands before an identifier is a pattern
    near = F.transform(candidates, lambda m: F.struct(m["value"].alias("value"), m["start"].alias("start"), m["end"].alias("end"), F.lower(F.substring(m["before"], -80, 80)).alias("before")))
    found = stored(rows.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), F.concat(*map(spans_of, KINDS)).alias("base"), near.alias("candidates")), folder + "/found")

    each = found.filter(F.size("candidates") > 0).select("row", F.explode(joined_groups(F.col("candidates"), F.col("base"))).alias("c"))
    contexts = F.filter(F.array(*[F.regexp_extract("c.before", rf"({p})\s+$", 1) for p in (r"\S+", r"\S+\s+\S+")]), lambda x: x != "")
    value = F.coalesce("c.seed.value", F.regexp_replace("c.value", r"^[\p{P}]+|[\p{P}]+$", ""))
    each = each.select("row", "c.start", "c.end", value.alias("value"), F.col("c.seed.kind").alias("seed"), "c.covered", F.explode(contexts).alias("context"))
    each = stored(each.filter("seed is not null or not covered"), folder + "/contexts")
    edges = stored(each.groupBy("context", "value").agg(F.max("seed").alias("seed")), folder + "/edges")
    patterns = spread_confidence(edges, folder, rounds, min_confidence, min_seeds)
    new = each.filter("not covered").join(patterns, "context").groupBy("row", "start", "end").agg(F.max(F.struct("confidence", "kind")).alias("best"))
    added = new.groupBy("row").agg(F.collect_list(F.struct("best.kind", "start", "end")).alias("added"))
    base = F.transform("base", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select("doc_id", "row", base.alias("base")).join(added, "row", "left").select("doc_id", "base", F.coalesce("added", F.array().cast("array<struct<kind:string,start:int,end:int>>")).alias("added"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what has a known form, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"), run_folder(spark, "personal_data"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"), listed(F.concat("base", "added")).alias("spans"))
