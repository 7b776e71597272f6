"""Language of texts, by a bidirectional gated recurrent network over bytes.

The network reads the bytes of a word in both directions and gives every byte
a distribution over languages. The distributions of all bytes of a text,
averaged, are the text's. It is trained here, by backpropagation through time,
on words of documents whose language is known. A word always gets the same
answer, so a task runs the network once for each distinct word it meets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Longer words are read in pieces of so many bytes.
SPAN = 24


def pad(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of words, one row each, and which of them are there."""
    width = max(map(len, words))
    codes = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), dtype=np.uint8).reshape(len(words), width)
    return codes, np.arange(width) < np.array([len(w) for w in words])[:, None]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Direction:
    """One gated recurrent layer. Its weights: input by byte, recurrent, candidate."""

    def __init__(self, weights: list[np.ndarray]):
        self.w, self.u, self.c = weights

    def forward(self, codes: np.ndarray, there: np.ndarray) -> np.ndarray:
        rows, width = codes.shape
        size = self.c.shape[0]
        h = np.zeros((rows, size), dtype=np.float32)
        self.steps, out = [], np.zeros((width, rows, size), dtype=np.float32)
        for t in range(width):
            x = self.w[codes[:, t]]
            gates = sigmoid(x[:, : 2 * size] + h @ self.u)
            z, r = gates[:, :size], gates[:, size:]
            new = np.tanh(x[:, 2 * size :] + (r * h) @ self.c)
            m = there[:, t, None]
            self.steps.append((h, z, r, new, m))
            h = np.where(m, h + z * (new - h), h)
            out[t] = h
        return out

    def backward(self, codes: np.ndarray, grad: np.ndarray) -> list[np.ndarray]:
        """Gradients of the weights, given those of the outputs."""
        dw, du, dc = (np.zeros_like(x) for x in (self.w, self.u, self.c))
        carried = np.zeros_like(grad[0])
        for t in reversed(range(len(grad))):
            h, z, r, new, m = self.steps[t]
            d = grad[t] + carried
            moved = d * m
            d_new = moved * z * (1 - new**2)
            d_rh = d_new @ self.c.T
            d_gates = np.concatenate([moved * (new - h) * z * (1 - z), d_rh * h * r * (1 - r)], axis=1)
            dc += (r * h).T @ d_new
            du += h.T @ d_gates
            np.add.at(dw, codes[:, t], np.concatenate([d_gates, d_new], axis=1))
            carried = d - moved * z + d_rh * r + d_gates @ self.u.T
        return [dw, du, dc]


class ByteNetwork:
    """Bidirectional layers and a softmax over ``languages`` at every byte."""

    def __init__(self, languages: list[str], size: int = 16, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.languages = languages
        shapes = 2 * [(256, 3 * size), (size, 2 * size), (size, size)] + [(2 * size, len(languages)), (len(languages),)]
        self.weights = [(rng.standard_normal(s) * (0.3 if s[0] == 256 else s[0] ** -0.5 if len(s) > 1 else 0)).astype(np.float32) for s in shapes]

    def positions(self, codes: np.ndarray, there: np.ndarray) -> np.ndarray:
        """Probabilities by byte, word and language."""
        self.ahead, self.back = Direction(self.weights[:3]), Direction(self.weights[3:6])
        self.states = np.concatenate([self.ahead.forward(codes, there), self.back.forward(codes[:, ::-1], there[:, ::-1])[::-1]], axis=2)
        scores = self.states @ self.weights[6] + self.weights[7]
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return scores / scores.sum(axis=2, keepdims=True)

    def gradients(self, codes: np.ndarray, there: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy over all bytes."""
        p = self.positions(codes, there)
        p[:, np.arange(len(target)), target] -= 1
        p *= there.T[:, :, None] / there.sum()
        d = p @ self.weights[6].T
        size = d.shape[2] // 2
        flat = self.states.reshape(-1, 2 * size)
        return [
            *self.ahead.backward(codes, d[:, :, :size]),
            *self.back.backward(codes[:, ::-1], d[::-1, :, size:]),
            flat.T @ p.reshape(-1, p.shape[2]),
            p.sum(axis=(0, 1)),
        ]

    def train(self, words: list[bytes], target: np.ndarray, steps: int = 500, batch: int = 256, rate: float = 0.01, seed: int = 7) -> None:
        """Adam over random batches of words."""
        rng = np.random.default_rng(seed)
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, steps + 1):
            at = rng.integers(0, len(words), batch)
            for w, g, a, b in zip(self.weights, self.gradients(*pad([words[i] for i in at]), target[at]), first, second, strict=True):
                a += 0.1 * (g - a)
                b += 0.001 * (g * g - b)
                w -= rate * (1 - step / (steps + 1)) * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)

    def word_sums(self, words: list[bytes]) -> np.ndarray:
        """Per word, the sum of its bytes' probabilities."""
        pieces = [(i, w[k : k + SPAN]) for i, w in enumerate(words) for k in range(0, len(w), SPAN)]
        pieces.sort(key=lambda x: len(x[1]))
        out = np.zeros((len(words), len(self.languages)), dtype=np.float32)
        for k in range(0, len(pieces), 2048):
            part = pieces[k : k + 2048]
            codes, there = pad([w for _, w in part])
            np.add.at(out, [i for i, _ in part], (self.positions(codes, there) * there.T[:, :, None]).sum(axis=0))
        return out


def train_network(docs: DataFrame, docs_per_language: int = 400, words: int = 60_000) -> ByteNetwork | None:
    """A network trained on words of at most so many documents of each language (``text``, ``lang``); None without any."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    known = docs.filter("lang is not null and text is not null").withColumn("place", F.row_number().over(order)).filter(F.col("place") <= docs_per_language)
    texts = [(r["lang"], r["text"].lower().encode().split()) for r in known.select("lang", "text").collect()]
    texts = sorted(x for x in texts if x[1])
    if not texts:
        return None
    network, rng = ByteNetwork(sorted({lang for lang, _ in texts})), np.random.default_rng(3)
    place = {lang: i for i, lang in enumerate(network.languages)}
    share = max(1, words // len(texts))
    sample = [(w[i][:SPAN], place[lang]) for lang, w in texts for i in rng.integers(0, len(w), share)]
    network.train([w for w, _ in sample], np.array([t for _, t in sample]))
    return network


def predict_language(docs: DataFrame, network: ByteNetwork | None, key: str = "doc_id", text: str = "text", most_words: int = 500_000) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``lang_pred`` and ``score``, the share of the predicted language.

    Texts that are null or have no letter are ``und`` with score 0, and so is
    every text if there is no network. Ties go to the language that sorts first.
    A task remembers at most ``most_words`` words.
    """
    letters = F.coalesce(docs[text].rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(docs[key].alias("doc_id"), F.when(letters, F.lower(docs[text])).alias("text"))
    weights, languages = (network.weights, network.languages) if network else ([], [])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if languages:
            own = ByteNetwork(languages)
            own.weights = weights
        known: dict[bytes, int] = {}
        sums = np.zeros((0, len(languages)), dtype=np.float32)
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            names, scores = [], []
            for start in range(0, len(texts), 256):
                part = [(x.as_py() or b"").split() if languages else [] for x in texts[start : start + 256]]
                new = {w for words in part for w in words if w not in known}
                if len(known) + len(new) > most_words:
                    known, sums = {}, sums[:0]
                    new = {w for words in part for w in words}
                if new:
                    known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
                    sums = np.concatenate([sums, own.word_sums(list(new))])
                for words in part:
                    if not words:
                        names.append("und")
                        scores.append(0.0)
                        continue
                    total = sums[np.fromiter(map(known.__getitem__, words), dtype=np.int64, count=len(words))].sum(axis=0, dtype=np.float64)
                    names.append(languages[int(total.argmax())])
                    scores.append(min(1.0, float(total.max() / total.sum())))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"])

    return rows.mapInArrow(predict, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a third of them (``held_out``) takes no part in training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    found = predict_language(docs, train_network(docs.filter(~held_out).select("text", "lang")))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
