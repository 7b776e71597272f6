"""Token alignment against a plain comparison of whole texts."""

import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from panelcast.llm import alignment

# made-up texts: odd spacing, marks that a tokenizer changes, bytes without a piece of their own, tokenizer control strings
TEXTS = [
    "The cat sat on the mat.", "  two  spaces \n\n and\tlines ", "naïve café — ½ 漢字 🙂 é", "a▁b", "", None, " ", "x" * 300,
    "<|endoftext|> </s> <0x41> it's", "The cat sat on the mat.", "the the the cat", "\x00    x ́y", "Hello, World! 12 345",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def spans(ids, spelling):
    out, at = [], 0
    for i in ids:
        out.append((i, at, at + len(spelling[i])))
        at += len(spelling[i])
    return out


def aligned_whole(texts, a_file, b_file):
    """Per text: tokens and links from whole-text encoding, comparing every A token with every B token."""
    a_tok, b_tok = Tokenizer.from_file(a_file), SentencePieceProcessor(model_file=b_file)
    a_tok.encode_special_tokens = True
    alphabet = alignment.byte_level_alphabet()
    out = []
    for text in texts:
        if not text:
            out.append(None)
            continue
        a_ids, b_ids = a_tok.encode(" " + text, add_special_tokens=False).ids, b_tok.encode(text)
        a_spelt = {i: bytes(alphabet[c] for c in a_tok.id_to_token(i)) for i in a_ids}
        b_spelt = {i: bytes([i - 3]) if b_tok.is_byte(i) else b_tok.id_to_piece(i).replace("▁", " ").encode() for i in b_ids}
        whole = (" " + text).encode()
        if b"".join(a_spelt[i] for i in a_ids) != whole or b"".join(b_spelt[i] for i in b_ids) != whole:
            out.append(None)
            continue
        a, b = spans(a_ids, a_spelt), spans(b_ids, b_spelt)
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [[",".join(str(i) for i, _, e in side if low < e <= high) for side in (a, b)] for low, high in zip([0, *ends], ends)]
        out.append((len(a), len(b), groups, [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]))
    return out


def test_alignment_equals_whole_text_comparison(documents, files, scratch_dir):
    docs = documents([(i, t, None, None) for i, t in enumerate(TEXTS)])
    aligned = alignment.align_texts(docs, *files)
    aligned.write.parquet(scratch_dir + "/aligned")
    b_ids = SentencePieceProcessor(model_file=files[1]).get_piece_size()
    rated = alignment.rate_links(docs.sparkSession.read.parquet(scratch_dir + "/aligned"), b_ids, scratch_dir).collect()
    whole = aligned_whole(TEXTS, *files)
    held = Counter(pair for w in whole if w for pair in set(w[3]))
    best = Counter()
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    assert len(rated) == len(TEXTS) and whole[3] is None
    for row in rated:
        found = whole[row.doc_id]
        n_a, n_b, groups, links = found or (0, 0, [], [])
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (n_a, n_b, len(groups), len(links)), TEXTS[row.doc_id]
        assert row.groups == ";".join("|".join(g) for g in groups)
        assert (row.n_best, row.count_sum) == (sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links))


def test_blocks_of_pairs_and_slices_of_texts_change_nothing(documents, files, scratch_dir, monkeypatch):
    docs = documents([(i, t, None, None) for i, t in enumerate(TEXTS)])
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        alignment.align_texts(docs, *files).write.parquet(scratch_dir + "/aligned")
    finally:
        docs.sparkSession.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    aligned = docs.sparkSession.read.parquet(scratch_dir + "/aligned")
    one = alignment.rate_links(aligned, 32_000, scratch_dir + "/one").collect()
    monkeypatch.setattr(alignment, "BLOCK_PAIRS", 40)
    assert sorted(one) == sorted(alignment.rate_links(aligned, 32_000, scratch_dir + "/more").collect())

    whole = alignment.Aligner(*files)
    text = " ".join(t for t in TEXTS if t and "▁" not in t) * 20
    expected = whole.align([text])[0].whole()
    monkeypatch.setattr(alignment, "SLICE_CHARS", 50)
    monkeypatch.setattr(alignment, "MOST_PIECES", 30)
    cut = alignment.Aligner(*files).align(["a", text, None])[1].whole()
    assert cut[1] == expected[1] and all(np.array_equal(cut[i], expected[i]) for i in (0, 2, 3))


def test_no_texts_give_no_rows(documents, files, scratch_dir):
    alignment.align_texts(documents([]), *files).write.parquet(scratch_dir + "/aligned")
    aligned = documents([]).sparkSession.read.parquet(scratch_dir + "/aligned")
    assert alignment.rate_links(aligned, 32_000, scratch_dir).count() == 0


def test_groups_break_where_both_end():
    a, b, a_at, b_at = alignment.coalesce_tokens(np.array([2, 2, 1]), np.array([3, 1, 1]))
    assert a.tolist() == [0, 0, 1] and b.tolist() == [0, 0, 1]
    assert list(zip(a_at.tolist(), b_at.tolist())) == [(0, 0), (1, 0), (1, 1), (2, 2)]
