"""Toxicity scores from a weighted lexicon.

Texts are folded first: case, accents, look-alike letters of other scripts and
digits that stand for letters all become plain letters, so that disguised words
match. The lexicon holds word stems with weights, learned from labelled
documents. An Aho-Corasick automaton finds all of them in one pass over a text.
Phrases in which a stem is harmless are exceptions. The summed weight is
normalised by the length of the text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.runs import let, run_folder, stored

# Characters and the plain letters they stand for: accented letters, look-alike
# Cyrillic and Greek letters, digits and signs used as letters.
DISGUISED = "àáâãäåæçèéêëìíîïñòóôõöøùúûüýÿß" + "абвеёзікмнорстухѕјԁ" + "αβεηικνορτυχ" + "01345789@$"
PLAIN = "aaaaaaaceeeeiiiinoooooouuuuyys" + "abbeeeikmhopctyxsjd" + "abenikvoptux" + "oieastbgas"
#: Lengths of the word beginnings that can become stems; whole words can as well.
STEM_LENGTHS = (5, 6, 7, 8)
#: The score of a text right at the learned limit.
LIMIT_SCORE = 0.7


def folded(text: Column) -> Column:
    """Lower-case words of plain letters with single blanks between and around them."""
    letters = F.translate(F.lower(F.coalesce(text, F.lit(""))), DISGUISED, PLAIN)
    return F.concat(F.lit(" "), F.regexp_replace(letters, r"[^\p{L}]+", " "), F.lit(" "))


@dataclass
class Lexicon:
    """Stems with weights, phrases that clear a stem, and the limit between clean and toxic."""

    stems: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    limit: float = 1.0

    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for stem, weight in self.stems.items():
            found.add_word(" " + stem, (len(stem), weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 1, None))
        if len(found):
            found.make_automaton()
        return found

    @staticmethod
    def hits(found, text: str) -> dict[int, float]:
        """Weight of each match by its start, without those inside an exception."""
        out: dict[int, float] = {}
        clear: list[tuple[int, int]] = []
        if len(found):
            for end, (size, weight) in found.iter(text):
                if weight is None:
                    clear.append((end - size, end))
                else:
                    out[end - size] = max(weight, out.get(end - size, 0.0))
        return {at: w for at, w in out.items() if not any(a <= at < b for a, b in clear)}

    def density(self, found, text: str) -> float:
        """Summed weight, normalised by the logarithm of the length in words."""
        weight = sum(self.hits(found, text).values())
        return weight / (1 + math.log1p(text.count(" ") / 100)) if weight else 0.0


def learn_lexicon(labelled: DataFrame, folder: str) -> Lexicon:
    """The lexicon of a bounded table of labelled rows: ``folded`` text and ``label`` (0 or 1).

    Evidence is a word after another word, counted once however many documents
    have it, so that copies of a document do not make its words look toxic. A
    stem enters if it stands in toxic documents more often than chance explains
    for as many stems as there are, and mostly there. Its weight is the log-odds.
    Counts are stored under ``folder``. A phrase of a matching word and the next
    word becomes an exception if it occurs in clean documents only, twice or
    more. The limit is what separates the labelled rows best.
    """
    words = F.split(F.trim("folded"), " ")
    pairs = let(words, lambda own: F.transform(own, lambda w, i: F.struct(w.alias("word"), F.get(own, i - 1).alias("before"))))
    contexts = labelled.select("label", F.explode(pairs).alias("p")).select("label", "p.word", "p.before").filter("length(word) > 2").distinct()
    stems = F.array_distinct(F.array("word", *[F.substring("word", 1, n) for n in STEM_LENGTHS]))
    counts = stored(contexts.select("label", F.explode(stems).alias("stem"), (F.length("word") == F.length("stem")).alias("whole")).groupBy("stem").agg(
        F.count_if(F.expr("label = 1")).alias("t"), F.count_if(F.expr("label = 0")).alias("c"), F.count_if(F.expr("label = 1 and whole")).alias("wt"), F.count_if(F.expr("label = 0 and whole")).alias("wc")
    ), folder)
    totals = counts.agg(F.sum("wt").alias("toxic"), F.sum("wc").alias("clean"), F.count("*").alias("stems")).first()
    if not totals["toxic"] or not totals["clean"]:
        return Lexicon({})
    prior = totals["toxic"] / (totals["toxic"] + totals["clean"])
    n = F.col("t") + F.col("c")
    surprise = F.when(F.col("t") > 0, F.col("t") * F.log(F.col("t") / (n * prior))).otherwise(0) + F.when(F.col("c") > 0, F.col("c") * F.log(F.col("c") / (n * (1 - prior)))).otherwise(0)
    weight = F.log((F.col("t") + 0.5) / (totals["toxic"] + 1)) - F.log((F.col("c") + 0.5) / (totals["clean"] + 1))
    rows = counts.filter((F.col("t") > F.col("c")) & (surprise > math.log(totals["stems"]) + 2)).select("stem", weight.alias("weight")).collect()
    every = {r["stem"]: r["weight"] for r in rows}
    lexicon = Lexicon({s: w for s, w in every.items() if not any(every.get(s[:k], -1) >= w - 0.5 for k in range(3, len(s)))})

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = lexicon.automaton()
        for batch in batches:
            out = [(" ".join(text[at:].split(" ", 3)[:3]).strip(), label) for text, label in zip(*(c.to_pylist() for c in (batch.column("folded"), batch.column("label"))), strict=True) for at in lexicon.hits(found, text)]
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in out], pa.string()), pa.array([x[1] for x in out], pa.int32())], names=["phrase", "label"])

    seen = labelled.mapInArrow(phrases, "phrase string, label int").groupBy("phrase").agg(F.sum("label").alias("t"), F.count("*").alias("n"))
    lexicon.exceptions = sorted(r["phrase"] for r in seen.filter("t = 0 and n > 1").collect())
    scored = np.array([(r["density"], r["label"]) for r in add_density(labelled, lexicon, ["label"]).collect()])
    lexicon.limit = best_limit(scored[:, 0], scored[:, 1])
    return lexicon


def best_limit(density: np.ndarray, label: np.ndarray) -> float:
    """The cut with the best F1 score, halfway to the next lower density."""
    values = np.unique(density)
    order = np.argsort(-density, kind="stable")
    right = np.cumsum(label[order])
    f1 = 2 * right / (np.arange(1, len(label) + 1) + label.sum())
    last = np.r_[density[order][1:] != density[order][:-1], True]  # equal densities stand or fall together
    cut = density[order][np.argmax(np.where(last, f1, -1))]
    below = values[values < cut]
    return max(1e-6, float(cut + (below[-1] if len(below) else 0)) / 2)


def add_density(docs: DataFrame, lexicon: Lexicon, keep: list[str]) -> DataFrame:
    """Columns ``keep`` and the ``density`` of each row of ``docs`` (with ``folded``)."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = lexicon.automaton()
        for batch in batches:
            density = [lexicon.density(found, t.as_py()) for t in batch.column("folded")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(density, pa.float64())], names=[*keep, "density"])

    fields = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(*keep, "folded").mapInArrow(score, f"{fields}, density double")


def score_texts(docs: DataFrame, lexicon: Lexicon, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and ``score`` from 0 (clean) to 1; null and empty texts score 0.

    Repeated and null ids keep their rows; other columns are ignored.
    """
    scored = add_density(docs.select(docs[key].alias("doc_id"), folded(docs[text]).alias("folded")), lexicon, ["doc_id"])
    limit = lexicon.limit * (1 - LIMIT_SCORE) / LIMIT_SCORE
    return scored.select("doc_id", (F.col("density") / (F.col("density") + limit)).alias("score"))


def document_toxicity(spark: SparkSession, tables_dir: str, fit_rows: int = 20_000) -> DataFrame:
    """Toxicity of every document.

    The lexicon is learned from at most ``fit_rows`` labelled documents, drawn by
    hash from two thirds of them; the other third (``held_out``) is for testing.
    """
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    chosen = labels.filter("toxic is not null and doc_id is not null").filter(~held_out).select("doc_id", F.col("toxic").cast("int").alias("label")).distinct().orderBy(F.xxhash64("doc_id"), "label").limit(fit_rows)
    folder = run_folder(spark, "toxicity")
    labelled = stored(docs.join(F.broadcast(chosen), "doc_id").select(folded(F.col("text")).alias("folded"), "label"), folder + "/labelled")
    scored = score_texts(docs, learn_lexicon(labelled, folder + "/stems"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LIMIT_SCORE).cast("int").alias("predicted"))
