"""Token-id files: raw payloads with a minimal perfect hash index for keyed access.

A corpus is tokenized and written as shards in ascending order of the document
key. Each shard is two files in a shared folder:

- ``*.ids``: the ids of all its documents, back to back, as little-endian
  unsigned integers (2 bytes when the vocabulary fits, else 4);
- ``*.idx``: NumPy arrays with the keys and token offsets of its documents, and
  a minimal perfect hash over its distinct keys. A key hashes to one slot; the
  slot holds a 32-bit fingerprint (so that foreign keys are turned away) and
  the position of the key's first document. A look-up costs the same however
  many documents a shard holds.

A manifest table (one row per shard, with its key range) ties them together.
A task that is run again writes new files; only files named in the manifest
count.
"""

from __future__ import annotations

import math
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs as stores
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.runs import run_folder, stored

MANIFEST = "shard long, path string, width int, first_key long, last_key long, n_docs long, n_tokens long"
#: Hash bits per key on each level of the index.
BITS_PER_KEY = 2


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit finalizer: spreads integer keys evenly, differently for each seed."""
    x = keys.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """A minimal perfect hash: n distinct keys go to the slots 0 to n-1, one each.

    On each level a key is hashed into a bit array. Keys that are alone on
    their bit stay there; the others move on to the next level. The slot of a
    key is the number of set bits before its own.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self.rank = np.cumsum(bits, dtype=np.int64) - bits

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels, rest = [], [], keys
        while len(rest):
            size = BITS_PER_KEY * len(rest) + 1
            at = (mix(rest, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            rest = rest[~alone[at]]
        return cls(np.array(sizes, dtype=np.int64), np.concatenate(levels) if levels else np.zeros(0, dtype=bool))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; for a key that was not built in, any slot or -1."""
        out = np.full(len(keys), -1, dtype=np.int64)
        open_ = np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            at = (mix(keys[open_], level) % np.uint64(size)).astype(np.int64) + self.starts[level]
            hit = self.bits[at]
            out[open_[hit]] = self.rank[at[hit]]
            open_ = open_[~hit]
        return out


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys, 977) >> np.uint64(32)).astype(np.uint32)


class Shard:
    """One shard, opened for reading: keyed access and iteration."""

    def __init__(self, path: str, width: int):
        fs, self.file = stores.FileSystem.from_uri(path)
        self.fs, self.width = fs, width
        with fs.open_input_file(self.file + ".idx") as f:
            self.keys, self.valid, self.offsets, sizes, bits, self.prints, self.first, self.copies = (np.load(f) for _ in range(8))
        self.hash = PerfectHash(sizes, bits)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each key, the position of its first document (-1 if absent) and how many follow under the same key."""
        slots = self.hash.slots(keys)
        known = slots >= 0
        known[known] = self.prints[slots[known]] == fingerprints(keys[known])
        known[known] = self.keys[self.first[slots[known]]] == keys[known]
        first, copies = np.full(len(keys), -1, dtype=np.int64), np.zeros(len(keys), dtype=np.int64)
        first[known], copies[known] = self.first[slots[known]], self.copies[slots[known]]
        return first, copies

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` to ``end`` of the payload, by one range read."""
        with self.fs.open_input_file(self.file + ".ids") as f:
            return np.frombuffer(f.read_at((end - start) * self.width, start * self.width), dtype=f"<u{self.width}")

    def get(self, key: int) -> list[np.ndarray]:
        """The ids of every document under a key, without reading any other document."""
        first, copies = self.find(np.array([key], dtype=np.int64))
        return [self.ids(*self.offsets[i : i + 2]) for i in range(first[0], first[0] + copies[0])]


class Encoder:
    """Whole texts to ids, each distinct word through the tokenizer once.

    Holds for tokenizers that split at white space and drop it, so that the
    ids of a text are those of its words in order. A text of another kind of
    tokenizer must be encoded whole; ``splits_words`` tells them apart.
    """

    def __init__(self, tokenizer_file: str, end_id: int, most_words: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.width = 2 if max(self.tokenizer.get_vocab_size(), end_id + 1) <= 2**16 else 4
        self.end = end_id.to_bytes(self.width, "little")
        self.known: dict[bytes, bytes] = {}
        self.most_words = most_words
        probe = "Probe one, two\n\tthree. ésta 4 x "
        self.splits_words = self.plain(probe) == b"".join(self.plain(w.decode()) for w in probe.encode().split()) == self.plain(probe.replace(" ", "  "))

        # ASCII letters need no normalizing but lower case, in tokenizers where these examples say so
        self.tails = {t.encode(): self.plain(t) for t in ".,"}
        examples = ("Probe", "unheardofly,", "thanedble.", "X", "s.")
        self.plain_letters = self.splits_words and all(self.pieces(w.encode()) == self.plain(w) for w in examples)

    def pack(self, ids: list[int]) -> bytes:
        return np.array(ids, dtype=f"<u{self.width}").tobytes()

    def plain(self, text: str) -> bytes:
        return self.pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def pieces(self, word: bytes) -> bytes | None:
        """The ids of a word of plain letters, maybe with a full stop or comma, straight from the model."""
        stem, tail = (word[:-1], self.tails[word[-1:]]) if word[-1:] in self.tails else (word, b"")
        return self.pack([t.id for t in self.tokenizer.model.tokenize(stem.lower().decode())]) + tail if stem.isalpha() else None

    def learn(self, words: list[bytes]) -> None:
        if self.plain_letters:
            self.known.update((w, ids) for w in words if (ids := self.pieces(w)) is not None)
            words = [w for w in words if w not in self.known]
        for i in range(0, len(words), 4096):
            part = words[i : i + 4096]
            encoded = self.tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
            self.known.update((w, self.pack(e.ids)) for w, e in zip(part, encoded, strict=True))

    def encode(self, text: bytes | None) -> bytes:
        """The packed ids of a text (null: none), with the end id."""
        if not text:
            return self.end
        if not self.splits_words:
            return self.plain(text.decode()) + self.end
        words = text.split()
        distinct = set(words)
        new = distinct.difference(self.known)
        if len(self.known) + len(new) > self.most_words:
            self.known.clear()
            new = distinct
        if new:
            self.learn(list(new))
        return b"".join(map(self.known.__getitem__, words)) + self.end


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str,
    folder: str,
    end_id: int = 2,
    key: str = "doc_id",
    text: str = "text",
    shard_chars: int = 48_000_000,
) -> DataFrame:
    """Tokenize ``docs`` into shards under ``folder``; returns the stored manifest.

    Documents lie in ascending key order. Repeated keys stay separate documents,
    next to each other, ordered by a hash of the text. A null key sorts first
    and can be read in order but not looked up. A null or empty text has the end
    id alone. An empty table gives an empty manifest. Other columns are ignored.
    ``folder`` must be one that every executor can reach: a shared mount, or an
    address that Arrow can open.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    chars = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, math.ceil(chars / shard_chars))
    fs, root = stores.FileSystem.from_uri(folder)
    fs.create_dir(root + "/files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, fs = Encoder(tokenizer_file, end_id), stores.FileSystem.from_uri(folder)[0]
        shard = TaskContext.get().partitionId()
        name = f"files/{shard:06d}-{uuid.uuid4().hex}"
        keys: list[np.ndarray] = []
        valid: list[np.ndarray] = []
        lengths: list[int] = []
        out = None
        for batch in batches:
            if not batch.num_rows:
                continue
            out = out or fs.open_output_stream(f"{root}/{name}.ids")
            column = batch.column("key")
            keys.append(column.fill_null(0).to_numpy(zero_copy_only=False))
            valid.append(column.is_valid().to_numpy(zero_copy_only=False))
            for x in batch.column("text").cast(pa.binary()):
                ids = encoder.encode(x.as_py())
                lengths.append(len(ids) // encoder.width)
                out.write(ids)
        if out is None:
            return
        out.close()
        key_of, known = np.concatenate(keys), np.concatenate(valid)
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        distinct, first, copies = np.unique(key_of[known], return_index=True, return_counts=True)
        first = first + int((~known).sum())  # null keys come first
        index = PerfectHash.build(distinct)
        slots = index.slots(distinct)
        order = np.argsort(slots)
        with fs.open_output_stream(f"{root}/{name}.idx") as f:
            for array in (key_of, known, offsets, index.sizes, index.bits, fingerprints(distinct)[order], first[order], copies[order]):
                np.save(f, array)
        low, high = (distinct[0], distinct[-1]) if len(distinct) else (None, None)
        row = [shard, f"{folder}/{name}", encoder.width, low, high, len(lengths), int(offsets[-1])]
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True))], schema=schema)

    schema = pa.schema([("shard", pa.int64()), ("path", pa.string()), ("width", pa.int32()), ("first_key", pa.int64()), ("last_key", pa.int64()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())])
    tie = F.xxhash64("text")
    ordered = rows.repartitionByRange(shards, F.col("key"), tie).sortWithinPartitions(F.col("key"), tie)
    return stored(ordered.mapInArrow(write, MANIFEST), folder + "/manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document of the files, found through the index: key, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    checksum of the document's ids as 32-bit little-endian integers.
    """
    before = F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = manifest.select("path", "width", F.coalesce(before, F.lit(0)).alias("before"), "shard")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row["path"], row["width"])
                first, copies = shard.find(shard.keys)
                # a document is the key's first one or one of its copies that follow; null keys are read in order
                at = np.arange(len(shard.keys))
                if not np.all(~shard.valid | ((first <= at) & (at < first + copies))):
                    raise ValueError(f"the index of {row['path']} does not match its payload")
                for lo in range(0, len(at), 4096):
                    hi = min(lo + 4096, len(at))
                    base = shard.offsets[lo]
                    ids = shard.ids(base, shard.offsets[hi]).astype("<u4")
                    crc = [zlib.crc32(ids[shard.offsets[i] - base : shard.offsets[i + 1] - base]) for i in range(lo, hi)]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(shard.keys[lo:hi], mask=~shard.valid[lo:hi]),
                            pa.array(row["before"] + shard.offsets[lo:hi]),
                            pa.array(np.diff(shard.offsets[lo : hi + 1])),
                            pa.array(crc, type=pa.int64()),
                        ],
                        names=["key", "start", "n_tokens", "ids_crc32"],
                    )

    # a stated number of partitions, since rows this small would otherwise be merged into one task
    tasks = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = shards.repartition(tasks, "shard")
    return spread.mapInArrow(read, "key long, start long, n_tokens long, ids_crc32 long")


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents as token files in a new shared folder and read them back."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    manifest = write_token_files(docs, tokenizer_file, run_folder(docs.sparkSession, "token_files"))
    return read_token_files(manifest).withColumnRenamed("key", "doc_id")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files of all documents: where each lies, its length and the checksum of its ids."""
    return tokenize_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
