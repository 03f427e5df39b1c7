"""Token alignment against a plain version built on the tokenizer libraries, on small made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from fleetlens.llm import token_alignment
from fleetlens.llm.tokens import _byte_symbols, vocabulary_path

BPE = vocabulary_path("byte_bpe_50k.json")
PIECES = vocabulary_path("piece_bpe_32k.model")
TEXTS = [None, "", " ", "the cat sat on unbelievable mats. " * 30, "a ▁ b", "a<|endoftext|> b <s> <0x41> <unk>", "é漢🙂 12,5", "é漢🙂 12,5",
         "end.\n\n  Next\tline \n x", "the  cat\x1c \x85 \xa0 sat ", "x" * 3000, " " * 3000 + "a", "\x00 ​ ﬁ é"]


def _plain(text, tokenizer, model):
    """Groups of ids by a walk over both token lists, or none if a list does not spell the text."""
    if not text:
        return []
    symbols = _byte_symbols()
    tokenizer.encode_special_tokens = True
    a = [(i, bytes(symbols[c] for c in tokenizer.id_to_token(i))) for i in tokenizer.encode(" " + text, add_special_tokens=False).ids]
    b = []
    for i in model.encode(text):
        piece = model.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()))
    whole = (" " + text).encode()
    if b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
        return []
    groups, at_a, at_b, left, right = [], 0, 0, [], []
    while a or b:
        if at_a <= at_b:
            i, token = a.pop(0)
            left.append(i)
            at_a += len(token)
        else:
            i, token = b.pop(0)
            right.append(i)
            at_b += len(token)
        if at_a == at_b:
            groups.append((left, right))
            left, right = [], []
    return groups


@pytest.mark.parametrize("frequent_pairs", [500_000, 20, 0])
def test_alignment_equals_a_plain_walk(spark, frequent_pairs):
    rnd = random.Random(3)
    words = ["the", "cat", "\n", "Straße", "don't", "12", "  ", "🙂", "unhappiness", "\t", "--", "naïve"]
    texts = TEXTS + [" ".join(rnd.choice(words) for _ in range(rnd.randint(1, 60))) for _ in range(60)]
    tokenizer, model = Tokenizer.from_file(BPE), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    groups = [_plain(t, tokenizer, model) for t in texts]
    links = [[(a, b) for left, right in own for a in left for b in right] for own in groups]
    counts = Counter(pair for own in links for pair in set(own))
    most = {}
    for (a, _), n in counts.items():
        most[a] = max(n, most.get(a, 0))

    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, pairs int")
    got = {r["doc_id"]: r for r in token_alignment.score_alignments(docs, BPE, PIECES, frequent_pairs).collect()}
    assert len(got) == len(texts)
    for i, (own, pairs) in enumerate(zip(groups, links)):
        row = got[i]
        shown = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own)
        assert row["groups_sha256"] == (hashlib.sha256(shown.encode()).hexdigest() if own else ""), texts[i]
        assert (row["n_a"], row["n_b"]) == (sum(len(a) for a, _ in own), sum(len(b) for _, b in own))
        assert (row["n_groups"], row["n_links"]) == (len(own), len(pairs))
        assert row["n_best"] == sum(counts[p] == most[p[0]] for p in pairs)
        assert row["count_sum"] == sum(counts[p] for p in pairs)


def test_wide_groups_count_the_same(monkeypatch):
    aligner, text = token_alignment.Aligner(BPE, PIECES), "漢字 unhappiness 🙂🙂 " * 3
    whole = aligner.align(text)
    monkeypatch.setattr(token_alignment, "WIDE_GROUP", 1)
    again = aligner.align(text)
    assert whole[:5] == again[:5] and (whole[5] == again[5]).all() and (whole[6] == again[6]).all()


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.score_alignments(docs, BPE, PIECES).count() == 0
