"""Token jobs against the tokenizer libraries, on small made-up texts."""

from __future__ import annotations

import glob
import hashlib
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from fleetlens.llm import packing, sentence_pieces, token_counts, token_files
from fleetlens.llm.tokens import vocabulary_path
from fleetlens.session import fresh_dir

BPE = vocabulary_path("byte_bpe_50k.json")
PIECES = vocabulary_path("piece_bpe_32k.model")
# Invented rows: null, empty, blanks only, special strings, one very long word, a long text, a repeated row.
TEXTS = [None, "", " ", "  \n\t ", "it's we'll 've ''s", "a<|endoftext|> b", "x" * 5000, "the cat sat. " * 900,
         "é漢🙂 12 ▁<s>", "é漢🙂 12 ▁<s>"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "n", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, start int")


def _ids(text):
    return Tokenizer.from_file(BPE).encode(text or "", add_special_tokens=False).ids


def _crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_counts_equal_the_library(docs):
    got = {r.doc_id: r for r in token_counts.count_tokens(docs, BPE, limit=512).collect()}
    for i, text in enumerate(TEXTS):
        assert (got[i].n_tokens, got[i].n_bytes) == (len(_ids(text)), len((text or "").encode()))
        assert got[i].over_limit == (got[i].n_tokens > 512)
    assert token_counts.count_tokens(docs.limit(0), BPE).count() == 0


def test_counter_on_random_texts():
    rnd, counter, library = random.Random(1), token_counts.TokenCounter(BPE), Tokenizer.from_file(BPE)
    texts = ["".join(rnd.choice("aestmdrvlL' '  \n\t\xa012!.é漢🙂") for _ in range(rnd.randint(0, 40))) for _ in range(3000)]
    assert counter.count(texts).tolist() == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_pieces_round_trip(docs):
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    for row in sentence_pieces.encode_and_decode(docs, PIECES).collect():
        ids = model.encode(TEXTS[row.doc_id] or "", add_bos=True, add_eos=True)
        assert bytes(row.ids) == np.array(ids, "<u4").tobytes()
        assert row.decoded == model.decode(ids)


def test_token_table_holds_all_ids_in_order(spark, docs):
    path = fresh_dir(spark, "test-token-table")
    token_files.write_token_table(docs, path, BPE, end_id=2)
    start = 0
    for row in sorted(token_files.read_token_table(spark, path).collect(), key=lambda r: r.doc_id):
        ids = _ids(TEXTS[row.doc_id]) + [2]
        assert (row.start, row.n_tokens, list(row.ids)) == (start, len(ids), ids)
        start += len(ids)


def test_packing_places_every_token_once(docs):
    rows = packing.pack_documents(docs, BPE, capacity=64).toPandas()
    for doc_id, own in rows.sort_values("piece").groupby("doc_id"):
        ids, at = _ids(TEXTS[doc_id]) + [0], 0
        for piece in own.itertuples():
            assert piece.start == at and piece.length <= 64 and piece.ids_crc32 == _crc(ids[at:at + piece.length])
            at += piece.length
        assert at == len(ids)
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert (own.offset == own.length.cumsum() - own.length).all() and own.length.sum() <= 64
    assert packing.pack_documents(docs.limit(0), BPE).count() == 0


def test_best_fit_fills_sequences():
    runs = packing.best_fit_places({60: 3, 40: 5, 10: 4}, 100)
    filled = {}
    for length, a, b, first, each, base in runs:
        for rank in range(a, b):
            filled.setdefault(first + (rank - a) // each, []).append((base + (rank - a) % each * length, length))
    assert len(filled) == 5  # 420 tokens
    for places in filled.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 100


def test_digest_of_no_tokens():
    table = sentence_pieces.ChunkTable(PIECES)
    assert hashlib.sha256(table.encode(None)[0]).digest() == hashlib.sha256(np.array([1, 2], "<u4").tobytes()).digest()


def test_token_files_allow_selective_reads(spark):
    docs = spark.range(30_000).selectExpr("id AS doc_id", "repeat(concat('word ', id, ' '), 40) AS text").coalesce(1)
    path = fresh_dir(spark, "test-token-layout")
    token_files.write_token_table(docs, path, BPE, end_id=2, row_group_bytes=1 << 18, page_rows=200)
    files = [pq.ParquetFile(f).metadata for f in glob.glob(path + "/*.parquet")]
    assert sum(m.num_row_groups for m in files) > len(files)
    for meta in files:
        group = meta.row_group(0)
        chunks = {group.column(i).path_in_schema.split(".")[0]: group.column(i) for i in range(group.num_columns)}
        assert all(c.has_offset_index for c in chunks.values()) and chunks["doc_id"].has_column_index
        assert "DELTA_BINARY_PACKED" in chunks["doc_id"].encodings and "DELTA_BINARY_PACKED" in chunks["first"].encodings
        assert "RLE_DICTIONARY" in chunks["ids"].encodings
