"""Parity sketches and the similarity join against brute force, on made-up words."""

from __future__ import annotations

import re

import numpy as np
import pytest

from fleetlens.llm import similar_sets
from fleetlens.llm.parity_sketches import bitmaps, sketch_keys
from fleetlens.llm.similarity_join import join_similar

WORDS = re.compile("[^\x20\x09-\x0D]+")


def test_similar_sets_share_two_keys_and_sketches_bound_their_difference():
    rng = np.random.default_rng(1)
    for percent in (75, 85, 95):
        for _ in range(400):
            size = int(np.exp(rng.uniform(0.7, 7)))
            union = rng.integers(0, 1 << 63, size, dtype=np.uint64)
            differing = size * (100 - percent) // 100
            side = rng.random(differing) < rng.random()
            a, b = (np.unique(np.concatenate([union[differing:], union[:differing][s]])) for s in (side, ~side))
            if differing:
                assert len(np.intersect1d(sketch_keys(a, percent), sketch_keys(b, percent))) >= 2
            odd = bitmaps([a, b], 512).view(np.uint64)
            assert np.bitwise_count(odd[0] ^ odd[1]).sum() <= differing


def _brute_force(texts, size, percent):
    sets = []
    for text in texts:
        words = WORDS.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(texts)))
    for _ in range(20):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    return sets, group


def _texts():
    rng = np.random.default_rng(2)
    words = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(900)]
    passage = words[:60]
    texts = [None, "", " \n ", "one two", "One TWO", "one\ntwo three four", "É x y z", "é x y z"]
    texts += [" ".join(words[k * 5:k * 5 + 150]) for k in range(20)]  # neighbours link, ends do not
    texts += [" ".join([*passage, *rng.choice(words, 12)]) for _ in range(30)]  # a passage that many share
    for size in (8, 9, 12, 40):  # each with one more word
        texts += [" ".join(words[300:300 + size + i]) for i in range(5)]
    return texts + texts[10:14]


@pytest.mark.parametrize("block_rows,most_blocks", [(4096, 16), (4, 1)])
def test_groups_equal_brute_force(spark, monkeypatch, block_rows, most_blocks):
    monkeypatch.setattr(similar_sets, "BLOCK_ROWS", block_rows)  # large buckets are split and compared in blocks
    monkeypatch.setattr(similar_sets, "MOST_BLOCKS", most_blocks)
    texts = _texts()
    sets, group = _brute_force(texts, 4, 85)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, keys int")
    got = {r["doc_id"]: r for r in join_similar(docs).collect()}
    assert [got[i]["component_id"] for i in range(len(texts))] == group
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]


def test_no_documents(spark):
    assert join_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert join_similar(spark.createDataFrame([(1, None)], "doc_id long, text string")).collect()[0]["component_id"] == 1
