"""Quality rules: documents that do not look like text of their language.

Two histograms describe a document: how its characters fall into classes, and
how often the commonest words of its language occur. Both are compared with
references counted over all documents of the language, by Jensen-Shannon
distance (0: equal, 1: nothing in common). Short documents give unsteady
histograms, so characters are compared from a minimum length on, and the limit
for words widens as texts get shorter. Documents that are too short or mostly
repeat themselves are rejected before that.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.runs import WORD, let, run_folder, stored

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
CLASSES = ("upper", "letter", "digit", "symbol", "other")


@dataclass(frozen=True)
class Rules:
    """What a document must meet to be kept."""

    min_words: int = 20
    max_repeat_percent: int = 30
    window: int = 8
    #: Largest distance of the character classes, for texts of at least so many characters.
    max_class_distance: float = 0.32
    min_chars: int = 200
    #: Largest distance of the common words; wider for texts of fewer than so many words.
    max_word_distance: float = 0.4
    steady_words: int = 100
    common_words: int = 16
    #: Texts of a language with fewer words in the corpus are compared with the characters of the
    #: whole corpus; their words are not compared, since other languages have other common words.
    min_reference_words: int = 2000


def repeated_words(words: Column, window: int) -> Column:
    """How many words lie in windows of ``window`` words that occur twice or more in the text.

    Windows are compared by 64-bit hashes. Sorted with their positions, equal
    windows become neighbours; the positions of those, in order, each add the
    words that the next one does not cover.
    """

    def count(hashes: Column) -> Column:
        pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twins = let(pairs, lambda p: F.filter(p, lambda x, i: (x["h"] == F.get(p, i - 1)["h"]) | (x["h"] == F.get(p, i + 1)["h"])))
        starts = F.array_sort(F.transform(twins, lambda x: x["i"]))
        return let(starts, lambda s: F.aggregate(F.transform(s, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(s, i + 1) - x, F.lit(window)))), F.lit(0), lambda a, b: a + b))

    def windows(h: Column) -> Column:
        # hashes of 1, 2, 4 ... words; two overlapping ones then cover the window
        def joined(span: int) -> Callable[[Column], Column]:
            return lambda p: F.transform(p, lambda x, i: F.xxhash64(x, F.get(p, i + span)))

        span = 1
        while 2 * span <= window:
            h, span = let(h, joined(span)), 2 * span
        h = let(h, joined(window - span)) if window > span else h
        return F.slice(h, 1, F.size(words) - (window - 1))

    hashes = windows(F.transform(words, lambda w: F.xxhash64(w)))
    some = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(count(h)))
    return F.when(F.size(words) > window, some).otherwise(0).cast("long")


def class_counts(text: Column, word_chars: Column, n_symbols: Column) -> dict[str, Column]:
    """Characters outside white space by class."""
    upper = F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long")
    letter = F.length(F.regexp_replace(text, r"\P{L}+", "")).cast("long") - upper
    digit = F.length(F.regexp_replace(text, r"\P{N}+", "")).cast("long")
    return {"upper": upper, "letter": letter, "digit": digit, "symbol": n_symbols, "other": word_chars - upper - letter - digit - n_symbols}


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def shares(counts: Column) -> Column:
    """A histogram as shares of one; all zero if it is empty."""
    return let(total(counts), lambda n: F.transform(counts, lambda c: F.when(n > 0, c / n).otherwise(0.0)))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms, given as arrays of counts."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    return F.sqrt(F.greatest(F.lit(0.0), total(F.zip_with(shares(p), shares(q), lambda a, b: part(a, b) + part(b, a))) / 2))


def word_limit(n_words: Column, rules: Rules) -> Column:
    """Largest word distance for a text; by chance alone, squared distances grow with one over the number of words."""
    return F.sqrt(rules.max_word_distance**2 + F.greatest(F.lit(0.0), 1 / F.greatest(n_words, F.lit(1)) - 1 / rules.steady_words))


def common_words(docs: DataFrame, rules: Rules) -> DataFrame:
    """Per language, its commonest words: a frequent-items sketch over every word, whose size does not grow with the corpus."""
    words = docs.select("lang", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    top = words.groupBy("lang").agg(F.expr(f"approx_top_k(word, {rules.common_words}, 10000)").alias("top"))
    return top.select(F.col("lang").alias("ref_lang"), F.transform("top", lambda x: x["item"]).alias("common"))


def measure(docs: DataFrame, rules: Rules) -> DataFrame:
    """Adds the counts that the rules look at to rows with ``lang``, ``text`` and ``common``."""
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.regexp_replace(x, BLANKS, "")) > 0)
    measured = (
        docs.withColumn("words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("word_chars", F.length(F.regexp_replace(text, BLANKS, "")).cast("long"))
        .withColumn("n_symbols", (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"))
        .withColumn("n_dup_lines", let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
        .withColumn("n_repeat_words", let(F.col("words"), lambda w: repeated_words(w, rules.window)))
        .withColumn("common_used", let(F.col("common"), lambda c: F.filter("words", lambda w: F.array_contains(c, w))))
    )
    classes = class_counts(text, F.col("word_chars"), F.col("n_symbols"))
    counts = [F.size("common_used") - F.size(F.array_remove("common_used", F.get("common", F.lit(i)))) for i in range(rules.common_words)]
    return measured.withColumns({f"c_{k}": v for k, v in classes.items()}).withColumn(
        "w", F.transform(F.array(*counts, F.col("n_words") - F.size("common_used")), lambda n: F.greatest(F.coalesce(n, F.lit(0)), F.lit(0)).cast("long"))
    )


def judge_documents(docs: DataFrame, folder: str, rules: Rules = Rules(), text: str = "text", lang: str = "lang", keep: list[str] | None = None) -> DataFrame:
    """One row per row of ``docs``: the columns ``keep`` (default all) as struct ``doc``, the counts, distances and verdict.

    ``base_failed`` marks texts that are too short or repeat themselves too
    much; ``kept`` is false for those and for texts too far from the reference
    of their language, or of the whole corpus if their language is rare. Null
    texts count as empty and fail. A null language is a language of its own. Equal rows get equal verdicts; an empty table gives
    none. Results of the one pass that measures the texts are stored under
    ``folder``.
    """
    own = F.struct(*[docs[c] for c in (docs.columns if keep is None else keep)])
    rows = docs.select(own.alias("doc"), F.coalesce(docs[lang].cast("string"), F.lit("")).alias("lang"), F.coalesce(docs[text], F.lit("")).alias("text"))
    common = stored(common_words(rows.select("lang", "text"), rules), folder + "/common")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *[f"c_{c}" for c in CLASSES], "w"]
    measured = stored(measure(rows.join(common, rows["lang"] == common["ref_lang"], "left"), rules).select("doc", "lang", *counts), folder + "/measured")
    n = rules.common_words + 1
    reference = measured.groupBy(F.col("lang").alias("ref_lang")).agg(
        F.sum("n_words").alias("ref_words"), *[F.sum(f"c_{c}").alias(f"r_{c}") for c in CLASSES], F.array(*[F.sum(F.get("w", F.lit(i))) for i in range(n)]).alias("r_w")
    )
    known = F.col("ref_words") >= rules.min_reference_words
    every = Window.partitionBy()  # one row per language
    reference = reference.withColumns({f"r_{c}": F.when(known, F.col(f"r_{c}")).otherwise(F.sum(f"r_{c}").over(every)) for c in CLASSES})
    judged = measured.join(reference, measured["lang"] == reference["ref_lang"], "left")
    class_distance = js_distance(F.array(*[f"c_{c}" for c in CLASSES]), F.array(*[f"r_{c}" for c in CLASSES]))
    word_distance = js_distance(F.col("w"), F.col("r_w"))
    failed = (F.col("n_words") < rules.min_words) | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words"))
    return (
        judged.withColumn("class_distance", F.when(F.col("word_chars") >= rules.min_chars, class_distance))
        .withColumn("word_distance", F.when(known & (F.col("n_words") > 0), word_distance))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.coalesce("class_distance", F.lit(0.0)) <= rules.max_class_distance) & (F.coalesce("word_distance", F.lit(0.0)) <= word_limit(F.col("n_words"), rules)))
        .select("doc", *counts[:5], "class_distance", "word_distance", "base_failed", "kept")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, distances and verdict of every document."""
    judged = judge_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), run_folder(spark, "quality"), keep=["doc_id"])
    return judged.select("doc.doc_id", *[c for c in judged.columns if c not in ("doc", "class_distance", "word_distance")], "class_distance", "word_distance")


def keep_good(docs: DataFrame, folder: str, rules: Rules = Rules()) -> DataFrame:
    """The rows of ``docs`` that meet the rules, with all their columns."""
    return judge_documents(docs, folder, rules).filter("kept").select("doc.*")
