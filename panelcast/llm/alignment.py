"""Aligning the tokens of two tokenizers over the bytes of the same texts.

The tokens of both lie on one axis of bytes. Sorted by start, with a running
maximum of their ends, they fall into groups: a new one begins where a token
starts at or after everything before it has ended. Those are the places where
both tokenizers end a token, so a group holds the shortest runs of ids that
spell the same bytes. Inside a group, an A token is linked to each B token that
it shares a byte with.

Neither tokenizer joins characters across a plain space between words, so texts
are cut there and each distinct piece is encoded and aligned once per task.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from itertools import chain, groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.runs import run_folder, stored

#: A single space between visible characters, where texts may be cut.
CUT = re.compile(r" (?=[\w!-~])(?<=[\w!-~] )")
#: A task cuts up about so many characters at a time, and forgets the pieces that it knows when there are so many.
SLICE_CHARS, MOST_PIECES = 1_000_000, 500_000
#: So many linked id pairs are looked up at a time.
BLOCK_PAIRS = 2_000_000

ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"


def is_visible(character: str) -> bool:
    """Whether texts may be cut at a space beside this character, as ``CUT`` does."""
    return character.isalnum() or "!" <= character <= "~"


def byte_level_alphabet() -> dict[str, int]:
    """The visible character that stands for each byte in byte-level vocabularies: bytes that
    print as themselves in Latin-1 do so, the others take the characters from U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or (161 <= b and b != 173)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """A tokenizer that never joins characters across a plain space between words, as ids and their bytes."""

    def __init__(self, spelling: list[bytes]):
        self.spelling = spelling
        self.sizes = np.array([len(s) for s in spelling], dtype=np.int64)

    def ids(self, pieces: list[str]) -> list[int]:
        """The ids of the pieces, back to back, each with a space before it."""
        raise NotImplementedError

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, back to back, and how many each piece has: -1 if it is not given back byte by byte.

        Pieces that begin and end with visible characters are encoded as one
        text; others, whose blanks could join, by themselves. If a text does not
        come back, its halves are tried.
        """
        joins = [is_visible(p[:1]) and is_visible(p[-1:]) for p in pieces]
        if len(pieces) > 1 and not all(joins):
            runs = [list(run) for _, run in groupby(zip(pieces, joins, range(len(pieces)), strict=True), key=lambda x: x[1] or -1 - x[2])]
            ids, many = zip(*(self.encode([p for p, *_ in run]) for run in runs), strict=True)
            return np.concatenate(ids), np.concatenate(many)
        ids = self.ids(pieces)
        if b"".join(map(self.spelling.__getitem__, ids)) == " ".join(["", *pieces]).encode():
            ids = np.array(ids, dtype=np.int64)
            ends = np.cumsum(pc.binary_length(pa.array(pieces)).to_numpy() + 1, dtype=np.int64)
            upto = np.searchsorted(np.cumsum(self.sizes[ids]), ends, side="right")
            return ids, np.diff(upto, prepend=0)
        if len(pieces) == 1:
            return np.zeros(0, dtype=np.int64), np.array([-1])
        half = len(pieces) // 2
        (a, n_a), (b, n_b) = self.encode(pieces[:half]), self.encode(pieces[half:])
        return np.concatenate([a, b]), np.concatenate([n_a, n_b])


class ByteVocabulary(Vocabulary):
    """The A side: a byte-level vocabulary of the tokenizers library, whose ids rise in the order of its merges."""

    #: How byte-level tokenizers split a text before they merge bytes.
    SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, path: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        alphabet = byte_level_alphabet()
        entries = Tokenizer.from_file(path).get_vocab(with_added_tokens=False)
        ranks = {bytes(map(alphabet.__getitem__, e)): i for e, i in entries.items() if alphabet.keys() >= set(e)}
        spelling = [b""] * (max(entries.values()) + 1)
        for spelt, i in ranks.items():
            spelling[i] = spelt
        super().__init__(spelling)
        # merging by rank gives what merging by rule gives, several times faster
        self.encoding = Encoding(path, pat_str=self.SPLIT, mergeable_ranks=ranks, special_tokens={})

    def ids(self, pieces: list[str]) -> list[int]:
        return self.encoding.encode_ordinary(" ".join(["", *pieces]))


class PieceVocabulary(Vocabulary):
    """The B side: a sentencepiece model with byte fallback, which puts a space before each text by itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        entries = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        super().__init__([bytes([int(e[3:5], 16)]) if self.model.is_byte(i) else e.replace("▁", " ").encode() for i, e in enumerate(entries)])

    def ids(self, pieces: list[str]) -> list[int]:
        lines = [" ".join(pieces[i : i + 64]) for i in range(0, len(pieces), 64)]  # its time grows faster than a text
        return list(chain.from_iterable(self.model.encode(lines, num_threads=1)))


def coalesce_tokens(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups and links of two runs of tokens that cover the same bytes, given their sizes.

    Returns the group of each A token, the group of each B token, and the
    positions of the A and the B token of every link, in order.
    """
    ends = np.concatenate([np.cumsum(a_sizes), np.cumsum(b_sizes)])
    starts = ends - np.concatenate([a_sizes, b_sizes])
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = starts[order][1:] >= reached[:-1]
    group = np.empty(len(order), dtype=np.int64)
    group[order] = np.cumsum(fresh) - 1
    n = len(a_sizes)
    first = np.searchsorted(ends[n:], starts[:n], side="right")
    many = np.searchsorted(starts[n:], ends[:n], side="left") - first
    a_at = np.repeat(np.arange(n), many)
    b_at = np.arange(len(a_at)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(first, many)
    return group[:n], group[n:], a_at, b_at


@cache
def marked_ids(n: int) -> list[str]:
    """The numbers below ``n``, each with every mark that can follow an id."""
    return [str(i) + mark for i in range(n) for mark in ",|;"]


def spell_groups(a_ids: np.ndarray, b_ids: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, n_ids: int) -> tuple[str, np.ndarray]:
    """All groups as text, each with a ``;`` after it, and where each ends."""
    side = np.repeat([0, 1], [len(a_ids), len(b_ids)])
    group, ids = np.concatenate([a_group, b_group]), np.concatenate([a_ids, b_ids])
    order = np.argsort(2 * group + side, kind="stable")
    group, side, ids = group[order], side[order], ids[order]
    last = np.diff(group, append=-1) != 0
    # after an id comes the next of its side, the other side or the next group
    mark = np.where(last, 2, np.diff(side, append=-1) != 0)
    width = np.searchsorted([10, 100, 1_000, 10_000, 100_000, 1_000_000], ids, side="right") + 2
    return "".join(map(marked_ids(n_ids).__getitem__, (3 * ids + mark).tolist())), np.cumsum(width)[last]


class Numbers(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class Aligner:
    """Aligned pieces, each worked out when it is first met."""

    def __init__(self, a_file: str, b_file: str):
        self.a, self.b = ByteVocabulary(a_file), PieceVocabulary(b_file)
        self.forget()

    def forget(self) -> None:
        self.known = Numbers()
        self.groups: list[str | None] = []
        self.counts = np.zeros((0, 4), dtype=np.int64)
        self.pairs, self.ends = np.zeros(0, dtype=np.int64), np.zeros(1, dtype=np.int64)

    def learn(self, pieces: list[str]) -> None:
        """Encode and align new pieces, all on one axis of bytes. A piece that a tokenizer changes has no groups."""
        (a_ids, n_a), (b_ids, n_b) = self.a.encode(pieces), self.b.encode(pieces)
        fits = (n_a >= 0) & (n_b >= 0)
        n_a, n_b = np.maximum(n_a, 0), np.maximum(n_b, 0)
        a_ids, b_ids = a_ids[np.repeat(fits, n_a)], b_ids[np.repeat(fits, n_b)]
        n_a, n_b = n_a * fits, n_b * fits
        a_group, b_group, a_at, b_at = coalesce_tokens(self.a.sizes[a_ids], self.b.sizes[b_ids])
        owner = np.repeat(np.arange(len(pieces)), n_a)
        n_links = np.bincount(owner[a_at], minlength=len(pieces))
        # pieces end where both tokenizers end, so that no group spans two of them
        n_groups = np.bincount(owner[np.flatnonzero(np.diff(a_group, prepend=-1))], minlength=len(pieces))
        text, group_ends = spell_groups(a_ids, b_ids, a_group, b_group, max(len(self.a.spelling), len(self.b.spelling)))
        ends = np.concatenate([[0], group_ends])[np.cumsum(n_groups)].tolist()
        self.groups += [text[i : j - 1] if ok else None for i, j, ok in zip([0, *ends], ends, fits.tolist())]
        self.counts = np.concatenate([self.counts, np.stack([n_a, n_b, n_groups, n_links], axis=1)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(n_links)])
        self.pairs = np.concatenate([self.pairs, a_ids[a_at] * len(self.b.spelling) + b_ids[b_at]])

    def align(self, texts: list[str | None]) -> list[Aligned]:
        """The aligned texts, in order. New pieces are worked out for many texts at a time."""
        out = [Aligned() for _ in texts]
        cut, size = [], 0
        for done, text in zip(out, texts, strict=True):
            for part in slices(text) if text else ():
                cut.append((done, CUT.split(part)))
                size += len(part)
                if size >= SLICE_CHARS:
                    self.add(cut)
                    cut, size = [], 0
        self.add(cut)
        return out

    def add(self, cut: list[tuple[Aligned, list[str]]]) -> None:
        """Add parts of texts, given as pieces, to what is aligned of their texts."""
        if len(self.known) > MOST_PIECES:
            self.forget()
        places = [list(map(self.known.__getitem__, part)) for _, part in cut]
        if len(self.known) > len(self.groups):
            self.learn(list(islice(reversed(self.known), len(self.known) - len(self.groups)))[::-1])
        for (done, _), places_of_one in zip(cut, places, strict=True):
            spelt = list(map(self.groups.__getitem__, places_of_one))
            if None in spelt:
                done.changed = True
                continue
            at = np.array(places_of_one)
            many = self.ends[at + 1] - self.ends[at]
            inside = np.arange(many.sum()) + np.repeat(self.ends[at] - np.cumsum(many) + many, many)
            done.parts.append((self.counts[at].sum(axis=0), ";".join(spelt), *np.unique(self.pairs[inside], return_counts=True)))


@dataclass
class Aligned:
    """What is aligned of one text, part by part."""

    parts: list[tuple[np.ndarray, str, np.ndarray, np.ndarray]] = field(default_factory=list)
    changed: bool = False

    def whole(self) -> tuple[np.ndarray, str, np.ndarray, np.ndarray]:
        """Counts (A tokens, B tokens, groups, links), groups, and distinct linked id pairs with their numbers of links."""
        if self.changed or not self.parts:
            return np.zeros(4, dtype=np.int64), "", np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        if len(self.parts) == 1:
            return self.parts[0]
        counts, groups, pairs, times = zip(*self.parts, strict=True)
        distinct, where = np.unique(np.concatenate(pairs), return_inverse=True)
        total = np.zeros(len(distinct), dtype=np.int64)
        np.add.at(total, where, np.concatenate(times))
        return sum(counts), ";".join(groups), distinct, total


def slices(text: str) -> Iterator[str]:
    """A text in parts of about ``SLICE_CHARS``, cut where pieces are."""
    start = 0
    while (cut := CUT.search(text, start + SLICE_CHARS)) is not None:
        yield text[start : cut.start()]
        start = cut.end()
    yield text[start:]


def align_texts(docs: DataFrame, a_file: str, b_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The two token sequences of every text, cut into groups that spell the same bytes.

    ``a_file`` is a byte-level vocabulary of the tokenizers library, ``b_file`` a
    sentencepiece model with byte fallback; both must be readable on every
    executor. A text is read with a space before it, which the second tokenizer
    adds by itself. One row per row of ``docs``: a new ``row`` number, ``doc_id``,
    the numbers of tokens, groups and links, ``groups`` (``a1,a2|b1;a3|b2``: ids
    of the first, then of the second tokenizer), and the distinct linked id
    pairs (``pairs``: A id times the size of the B vocabulary, plus B id) with
    their numbers of links (``times``). Null and empty texts, and texts that a
    tokenizer does not give back byte by byte, have no tokens: zeros and ''.
    Repeated rows and null keys stay rows of their own; other columns are ignored.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(a_file, b_file)
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                done = [aligned.whole() for aligned in aligner.align(batch.column("text").to_pylist())]
                counts = np.array([d[0] for d in done])
                ends = pa.array(np.cumsum([0] + [len(d[2]) for d in done]), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([d[i] for d in done]))) for i in (2, 3)]
                columns = [batch.column("row"), batch.column("doc_id"), *map(pa.array, counts.T), pa.array([d[1] for d in done], pa.string()), *lists]
                yield pa.RecordBatch.from_arrays(columns, names=["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), docs[key].cast("long").alias("doc_id"), docs[text].alias("text"))
    return numbered.mapInArrow(align, ALIGNED)


def pair_counts(aligned: DataFrame, b_ids: int) -> DataFrame:
    """How many texts hold each id pair linked, and whether that is the most for its A id: (pair, n_docs, is_best)."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_docs"))
    of_a = Window.partitionBy(F.floor(F.col("pair") / b_ids))  # no more rows than the B vocabulary has ids
    return counts.withColumn("is_best", F.col("n_docs") == F.max("n_docs").over(of_a))


def rate_links(aligned: DataFrame, b_ids: int, folder: str) -> DataFrame:
    """Adds how well the links of each text agree with the corpus, in place of its pairs.

    ``aligned`` is a stored table of ``align_texts``. ``n_best`` counts the links
    whose id pair is the most frequent one of its A id, ties included;
    ``count_sum`` adds up the number of texts that hold the pair, over all links.
    The pairs, at most as many as the vocabularies allow, are looked up in blocks
    of bounded size, so that no task holds them all.
    """
    spark = aligned.sparkSession
    counts = stored(pair_counts(aligned, b_ids), folder + "/pairs")
    blocks = max(1, -(-counts.count() // BLOCK_PAIRS))
    kept = [c for c in aligned.columns if c not in ("pairs", "times")]
    parts = None
    for block in range(blocks):
        rows = counts.filter(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == block).toArrow().sort_by("pair")
        known = spark.sparkContext.broadcast([rows[c].to_numpy() for c in ("pair", "n_docs", "is_best")])
        part = aligned.mapInArrow(_rating(known, kept), aligned.select(*kept, F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum")).schema)
        parts = part if parts is None else parts.unionByName(part)
    return parts.groupBy(*kept).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def _rating(known, kept: list[str]):
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n_docs, is_best = known.value
        for batch in batches:
            ends = batch.column("pairs").offsets.to_numpy()
            mine, times = (batch.column(c).values.to_numpy()[ends[0] : ends[-1]] for c in ("pairs", "times"))
            at = np.searchsorted(pairs, mine)
            at[at == len(pairs)] = 0
            times = np.where(pairs[at] == mine, times, 0) if len(pairs) else np.zeros(len(mine), dtype=np.int64)
            sums = []
            for value in (is_best, n_docs):
                upto = np.concatenate([[0], np.cumsum(times * value[at])]) if len(pairs) else np.zeros(len(mine) + 1, dtype=np.int64)
                sums.append(pa.array(np.diff(upto[ends - ends[0]])))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *sums], names=[*kept, "n_best", "count_sum"])

    return rate


def document_alignments(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document, how the tokens of a byte-level and of a word-piece vocabulary line up."""
    tokenizers = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    folder = run_folder(spark, "alignment")
    b_file = os.path.join(tokenizers, "piece_bpe_32k.model")
    found = align_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), os.path.join(tokenizers, "byte_bpe_50k.json"), b_file)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = stored(found.withColumn("groups", digest).withColumnRenamed("groups", "groups_sha256"), folder + "/aligned")
    return rate_links(aligned, len(PieceVocabulary(b_file).spelling), folder).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
