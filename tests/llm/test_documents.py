"""Document and vector jobs against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd

import corpus_pipeline
from fleetlens.llm import host_quality, line_templates, near_duplicates, quality_model, vector_tree, warc
from fleetlens.session import fresh_dir

WORDS = re.compile("[^\x20\x09-\x0D]+")


def _prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n))


def _docs(spark, texts):
    rows = [(i, t, f"host{i % 2}" if i else None, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int")


def test_rule_figures(spark):
    texts = [None, "", "a b c a b c a b", "x y\nx y\n\n#$ é", _prose(1, 200), _prose(1, 200), "a " * 3000]
    got = {r.doc_id: r for r in host_quality.judge_documents(_docs(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = WORDS.findall(text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert got[i].kept == (i in (4, 5))
    assert got[3].n_symbols == 2 and got[3].n_dup_lines == 1
    kept = host_quality.keep_good_documents(_docs(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == [4, 5] and kept.columns == _docs(spark, texts).columns


def test_a_host_decides_about_documents_near_the_limits(spark):
    good, bad = _prose(1, 100), _prose(2, 100) + " #" * 40
    twin = _prose(3, 100) + " #" * 15  # over the limit for symbols, but not by much
    rows = [(i, good if i < 60 else bad, "good" if i < 60 else "bad") for i in range(120)] + [(200, twin, "good"), (201, twin, "bad")]
    rows += [(300 + i, bad if i % 2 else good, f"small{i}") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in host_quality.judge_documents(docs).collect()}
    assert got[200].kept and not got[201].kept
    assert all(got[i].kept == (i % 2 == 0) for i in range(300, 340))
    assert sorted(r.doc_id for r in host_quality.keep_good_documents(docs).collect()) == sorted(i for i, r in got.items() if r.kept)
    assert host_quality.keep_good_documents(docs.limit(0)).count() == 0


def test_hosts_that_differ_by_chance_alone_are_treated_alike(spark):
    rng = np.random.default_rng(3)
    figures = spark.createDataFrame([(f"host{i % 400}", bool(rng.random() < 0.3), 0.0) for i in range(2000)],
                                    "host string, base_failed boolean, excess double")
    rates = [r.host_rate for r in host_quality.host_limits(figures).collect()]
    assert max(rates) - min(rates) < 0.1


def test_archives_round_trip(spark):
    tricky = "\r\n\r\nWARC/1.1\r\nx"
    html = [None, "", "\n", "short", "short", "a" * 70000 + tricky * 3, tricky * 100, tricky * 100, "é" * 200000]
    pages = spark.createDataFrame([(i, h, "u") for i, h in enumerate(html)], "page_id long, html string, payload string")
    path = fresh_dir(spark, "test-archives")
    warc.write_archives(pages, path, segment_bytes=5000)
    rows = {r.page_id: r for r in warc.reassemble(warc.read_records(spark, path)).collect()}
    for i, h in enumerate(html):
        if i == 6:
            assert (rows[i].record_type, rows[i].refers_to, rows[i].payload) == ("revisit", 7, None)
        else:
            assert rows[i].record_type == "response" and bytes(rows[i].payload) == (h or "").encode()


def test_revisits_and_repeated_pages_are_restored(spark):
    # made-up pages: copies, one page_id with two payloads, an exact repeat, null and short texts
    large, other = "a\r\n" * 40_000, "é" * 3_000
    pages = [(1, large), (2, large), (5, large), (5, large), (5, other), (3, other), (4, None), (6, ""), (7, "short"), (8, "short")]
    path = fresh_dir(spark, "test-archives")
    warc.write_archives(spark.createDataFrame([(i, t, "x") for i, t in pages], "page_id long, html string, digest string"), path)
    records = warc.read_records(spark, path)
    got = sorted(map(tuple, warc.restore_revisits(warc.reassemble(records)).collect()), key=repr)
    want = []
    for page_id, html in pages:
        data = (html or "").encode()
        revisits = page_id < 5 and len(data) >= 1000
        want.append((page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisits else "response", 5 if revisits else None))
    assert got == sorted(want, key=repr)
    alone = warc.reassemble(records).where("record_type = 'revisit'")
    assert [r["payload_bytes"] for r in warc.restore_revisits(alone).collect()] == [None] * 3


def test_no_pages(spark):
    path = fresh_dir(spark, "test-archives")
    warc.write_archives(spark.createDataFrame([], "page_id long, html string"), path)
    assert warc.restore_revisits(warc.reassemble(warc.read_records(spark, path))).count() == 0


def test_every_record_is_read_back_wherever_buffers_end(spark):
    pages = spark.range(20000).selectExpr("id as page_id", "repeat('x', cast(id % 97 as int)) as html").coalesce(1)
    path = fresh_dir(spark, "test-many-records")
    warc.write_archives(pages, path)
    assert warc.reassemble(warc.read_records(spark, path)).select("page_id").distinct().count() == 20000


def test_recurring_lines_stay_in_the_first_document(spark):
    notice = "Order 17 was shipped to the address that you gave us on the day you ordered it"
    other = notice.replace("17", "4711")
    texts = [f"{_prose(i, 20)}\n{notice if i % 2 else other}\n{_prose(i + 50, 9)}" for i in range(4)] + [None, "", notice]
    got = {r.row.doc_id: r for r in line_templates.drop_repeated_lines(_docs(spark, texts)).collect()}
    assert got[0].text == texts[0] and got[4].text is None and got[5].text == ""
    for i in (1, 2, 3):
        assert got[i].text.split("\n") == [texts[i].split("\n")[0], texts[i].split("\n")[2]]
    left = line_templates.without_repeated_lines(_docs(spark, texts)).collect()
    assert sorted(r.doc_id for r in left) == [0, 1, 2, 3, 4, 5]


def test_short_lines_recur_only_in_many_texts(spark):
    texts = [f"{_prose(i, 20)}\nAll rights reserved." + "\nThe end" * (i < 19) for i in range(20)]
    got = {r.row.doc_id: r.text for r in line_templates.drop_repeated_lines(_docs(spark, texts)).collect()}
    assert got == {0: texts[0]} | {i: texts[i].replace("\nAll rights reserved.", "") for i in range(1, 20)}


def test_different_figures_and_lines_without_letters_stay(spark):
    rows = ["12 34 56 78", "9 1,5 7.25 2020", "7 7 7 7", "Revenue 2021 12.5 million", "Revenue 1999 803 million", "Revenue 3 4 million"]
    texts = [f"{_prose(i, 20)}\n{rows[i % 3]}\n---- ---- ---- ----\n}}\n{rows[3 + i % 3]}\n1 2 3 4 5" for i in range(3)]
    got = {r.row.doc_id: r.text for r in line_templates.drop_repeated_lines(_docs(spark, texts)).collect()}
    assert got == dict(enumerate(texts))


def test_exact_recurrence_equals_brute_force(spark):
    rng = np.random.default_rng(8)
    pool = [_prose(200 + i, n) for i, n in enumerate([4, 5, 6, 7, 8, 60, 70, 80] * 3)]
    texts = ["\n".join(rng.choice(pool, rng.integers(1, 7))) for _ in range(30)]
    expected = []
    for i, text in enumerate(texts):
        kept = []
        for line in text.split("\n"):
            holders = [j for j, other in enumerate(texts) if line in other.split("\n")]
            recurs = len({texts[j] for j in holders}) >= (2 if len(line.split()) > 50 else 3)
            kept += [line] * (not recurs or i == holders[0])
        expected.append("\n".join(kept))
    got = {r.row.doc_id: r.text for r in line_templates.drop_repeated_lines(_docs(spark, texts)).collect()}
    assert got == dict(enumerate(expected))
    assert line_templates.drop_repeated_lines(_docs(spark, texts).limit(0)).count() == 0


def test_a_passage_shared_by_two_texts_stays_in_the_first(spark):
    passage, sentence = _prose(70, 51), _prose(71, 50)
    texts = [f"{_prose(i, 90)}\n{passage}\n{sentence}" for i in range(2)]
    got = {r.row.doc_id: r.text for r in line_templates.drop_repeated_lines(_docs(spark, texts)).collect()}
    assert got == {0: texts[0], 1: f"{_prose(1, 90)}\n{sentence}"}


def test_the_pipeline_drops_near_duplicates_whole_and_shared_passages(spark):
    passage, other, rest = _prose(72, 60), _prose(73, 60), _prose(74, 90)
    texts = [f"{passage}\n{rest[:240]}\n{rest[240:]}", f"{passage}\n{rest[:240]}\n{rest[240:]} end",
             f"{_prose(75, 90)}\n{other}", f"{_prose(76, 90)}\n{other}"]
    docs = _docs(spark, texts)
    for stage in (corpus_pipeline.line_dedup, corpus_pipeline.near_duplicates):
        docs = stage(spark, docs, "")
    assert {r.doc_id: r.text for r in docs.collect()} == {0: texts[0], 2: texts[2], 3: _prose(76, 90)}


def test_copies_keep_their_lines_for_the_pipeline(spark):
    lines = [_prose(80 + i, 12) for i in range(8)]
    texts = ["\n".join([*lines[:i], _prose(90 + i, 12), *lines[i + 1:]]) for i in range(4)] + [f"{lines[7]}\n{_prose(99, 40)}"]
    docs = corpus_pipeline.line_dedup(spark, _docs(spark, texts), "")
    assert {r.doc_id: r.text for r in docs.collect()} == dict(enumerate(texts[:4])) | {4: _prose(99, 40)}


def test_near_duplicates_equal_brute_force(spark):
    base = _prose(3, 300).split()
    chain = [" ".join(base[k * 8:k * 8 + 150]) for k in range(12)]
    texts = [None, "", "one two", "One TWO", *chain, chain[5].upper(), _prose(9, 50), chain[0] + " end"]
    sets = []
    for text in texts:
        words = WORDS.findall((text or "").lower())
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(_docs(spark, texts)).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert near_duplicates.near_duplicate_groups(_docs(spark, texts).limit(0)).count() == 0


def test_classifier_tells_unseen_texts_apart():
    good, bad = [_prose(i, 60) for i in range(80)], [_prose(i, 60).replace(" ", "$$ ") for i in range(100, 180)]
    samples = []
    for label, texts in ((1, good[:60]), (0, bad[:60])):
        for text in texts:
            buckets, count = np.unique(quality_model.features([text])[0], return_counts=True)
            samples.append((buckets, (count / count.sum()).astype(np.float32), label))
    weights, bias = quality_model.train(samples)
    assert (quality_model.score(good[60:], weights, bias) > 0.7).all()
    assert (quality_model.score(bad[60:], weights, bias) < 0.7).all()
    assert quality_model.score([None, "", " \n", "x"], weights, bias)[:3].tolist() == [0.5] * 3


def test_scoring_many_texts_needs_little_memory():
    texts = pd.Series([f"text {i} says the same few words " * 40 for i in range(3000)])
    weights = np.random.default_rng(1).normal(size=quality_model.BUCKETS)
    tracemalloc.start()
    try:
        scores = quality_model._series(texts, weights, 0.1)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 100e6
    assert np.array_equal(scores[::500], quality_model.score(texts[::500].tolist(), weights, 0.1))


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(5)
    points = (rng.normal(size=(40, 6))[rng.integers(0, 40, 1500)] + rng.normal(size=(1500, 6)) / 10).astype(np.float32)
    points[100:400] = points[100]  # a large group of copies
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(2000, None), (2100, [0.0] * 6), (2200, [float("nan")] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vector_tree.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0")).toPandas()
    found = total = 0
    for query, own in got.sort_values("rank").groupby("query_id"):
        distance = np.sqrt(((points.astype(float) - points[query].astype(float)) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(1500), distance)) if i != query][:10]
        found += len(set(order) & set(own.vec_id))
        total += 10
        assert np.allclose(own.score, distance[own.vec_id], atol=1e-12) and list(own["rank"]) == list(range(1, 11))
    assert total == 150 and found >= 0.9 * total


def test_a_query_in_a_thinly_filled_leaf_gets_all_its_neighbours(spark):
    points = np.random.default_rng(6).normal(size=(1000, 3)) + 10
    points[:3] += 1000
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    got = vector_tree.nearest_neighbours(vectors, vectors.where("vec_id = 0"), recall=0.1).collect()
    assert sorted(r["rank"] for r in got) == list(range(1, 11)) and {1, 2} < {r.vec_id for r in got}


def test_a_very_long_word_takes_no_longer_than_many_short_ones():
    words = ["x" * 200_000, *"one two three four five six seven eight nine".split()]
    began = time.process_time()
    assert len(line_templates.line_keys(words)) == 1
    assert time.process_time() - began < 5
