"""Operators over small made-up tables with odd rows, and over the stored ones."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from berthwise.llm import (
    jobs, near_duplicates, personal_data, quality_classifier, quality_rules,
    revisits, top_k_search, toxicity,
)
from tests.llm.test_text_helpers import WORD, plain_shingles


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Made-up rows: null and empty texts, a null id, repeated rows, clashing extra columns."""
    long = " ".join(f"w{i % 97}x{i}" for i in range(5000))
    rows = [(1, None), (2, ""), (3, "same words here now"), (4, "Same  words here NOW"), (5, long), (6, long + " end"), (7, "a b c d e f"), (7, "a b c d e f"), (None, "x y"), (8, " \n\t")]
    return spark.createDataFrame([(i, t, None, 0.5, True) for i, t in rows], "doc_id long, text string, lang string, score double, kept boolean")


@pytest.fixture(scope="module")
def no_labels(spark):
    return spark.createDataFrame([], "doc_id long, quality int, toxic int")


def test_groups_of_odd_documents(odd_documents):
    found = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(odd_documents).collect()}
    assert found == {
        (1, 0, 1, True), (2, 0, 2, True), (3, 1, 3, True), (4, 1, 3, False), (5, 4996, 5, True), (6, 4997, 5, False),
        (7, 2, 7, True), (8, 0, 8, True), (None, 1, None, True),
    }
    assert near_duplicates.keep_first_of_groups(odd_documents).count() == 7


def test_groups_equal_brute_force(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    sets = {r.doc_id: plain_shingles(r.text or "") for r in documents.collect()}
    groups = {i: i for i in sets}
    ids = sorted(sets)
    for i in ids:
        for j in ids:
            shared = len(sets[i] & sets[j])
            if i < j and shared and 100 * shared >= 75 * len(sets[i] | sets[j]) and groups[i] != groups[j]:
                low, high = sorted((groups[i], groups[j]))
                groups = {k: low if g == high else g for k, g in groups.items()}
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(documents).collect()} == groups


def test_search_equals_brute_force(spark):
    """Made-up vectors with ties, copies and unusable rows."""
    draw = np.random.default_rng(0)
    vectors = np.round(draw.normal(size=(700, 8)), 1)
    vectors[300:400] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1001, [1.0] * 7 + [None]), (1002, [float("nan")] * 8), (1003, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_k_search.search_top_k(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect()
    whole = np.floor(vectors * 1024).astype(int)
    expected = []
    for query in range(0, 700, 100):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != query][:10]
        expected += [(query, rank, i, scores[i]) for rank, i in enumerate(order, 1)]
    assert [tuple(r) for r in found] == expected
    assert top_k_search.search_top_k(table.limit(0), F.lit(True)).count() == 0


def test_measures_equal_plain_counts(spark, small_dir, odd_documents, no_labels):
    stored = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "lang")
    documents = stored.unionByName(odd_documents.select("doc_id", "text", "lang"))
    judged = Counter(tuple(r) for r in quality_rules.judge_documents(documents, no_labels).collect())
    expected = Counter()
    for doc_id, text, _ in documents.collect():
        text = text or ""
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        seen = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)})
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        expected[doc_id, len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), repeated, failed, not failed] += 1
    assert judged == expected
    assert quality_rules.keep_good(odd_documents, no_labels).columns == odd_documents.columns


def test_few_labels_admit_cutoffs_that_reject_bad_documents(spark):
    """Made-up texts: bad ones are full of symbols; good ones of one language are all in capitals."""
    good, bad = (" ".join(f"{sign}w{i}" for i in range(60)) for sign in ("", "#"))
    groups = [("en", good, 1, 400), ("en", bad, 0, 20), ("de", good.upper(), 1, 450), ("de", bad, 0, 20), ("fi", good, 1, 150), ("et", good, 1, 150), ("et", bad, 0, 5)]
    rows = [(lang, text, quality) for lang, text, quality, count in groups for _ in range(count)]
    documents = spark.createDataFrame([(i, t, lang) for i, (lang, t, _) in enumerate(rows)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, q) for i, (_, _, q) in enumerate(rows)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_rules.judge_documents(documents, labels).filter("kept").collect()}
    assert kept == {i for i, (_, _, quality) in enumerate(rows) if quality}


def test_small_strata_are_judged_together():
    assert quality_rules.strata_alone([1973, 488, 475, 307], 0) == 4
    assert quality_rules.strata_alone([1973, 488, 100, 90], 60) == 2
    assert quality_rules.strata_alone([1973, 488, 20], 0) == 1
    assert quality_rules.strata_alone([100, 90], 0) == quality_rules.strata_alone([], 0) == 0


def test_binomial_tail_is_exact(spark):
    from math import comb, log

    cases = [(0, 10), (3, 200), (9, 1000)]
    table = spark.createDataFrame(cases, "rejected long, total long")
    tails = table.select(quality_rules.log_binomial_tail(F.col("rejected"), F.col("total"), 0.02)).collect()
    for (k, n), (tail,) in zip(cases, tails):
        assert tail == pytest.approx(log(sum(comb(n, i) * 0.02**i * 0.98 ** (n - i) for i in range(k + 1))))


@pytest.mark.parametrize("job, label, least", [("document_quality", "quality", 0.95), ("document_toxicity", "toxic", 0.95)])
def test_held_out_accuracy(spark, data_root, job, label, least):
    scored = getattr(jobs, job)(spark, f"{data_root}/sf0.1").filter("held_out")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    assert scored.join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least


def test_every_odd_row_gets_a_result(odd_documents, no_labels):
    for scored in (quality_classifier.score_quality(odd_documents, no_labels), toxicity.score_toxicity(odd_documents, no_labels)):
        assert {r.score for r in scored.collect()} == {0.5} and scored.count() == 10
    assert personal_data.find_personal_data(odd_documents).count() == 10
    assert personal_data.mask_personal_data(odd_documents).collect() == odd_documents.collect()


def test_revisits_take_the_latest_earlier_response(spark):
    """Made-up captures of one page under several spellings."""
    def at(hour: int) -> dt.datetime:
        return dt.datetime(2026, 1, 1, hour)

    full = 'HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nETag: "%s"\r\nAge: 1'
    rows = [
        (1, "http://www.Host.example/a#top", at(1), 200, full % "one"),
        (2, "https://host.example/a?utm_source=x", at(2), 304, 'Content-Type: none\r\nETag: W/"one"\r\nAge: 2'),
        (3, "http://host.example/a", at(3), 200, full % "two"),
        (4, "http://host.example:80/a", at(4), 304, 'ETag: "one"'),
        (5, "http://host.example/a", at(5), 304, None),
        (6, "http://host.example/b", at(5), 304, ""),
        (7, None, at(5), 304, ""),
        (8, "http://host.example/a", at(1), 304, ""),
    ]
    table = spark.createDataFrame(rows, "capture_id long, url string, captured_at timestamp, status int, headers string")
    found = {r.capture_id: r for r in revisits.resolve_revisits(table).collect()}
    assert {i: (r.source_id, r.outcome) for i, r in found.items()} == {
        2: (1, "resolved"), 4: (None, "changed"), 5: (3, "resolved"), 6: (None, "no_source"), 7: (None, "no_source"), 8: (None, "no_source"),
    }
    assert found[2].headers == {"content-type": "text/html", "etag": 'W/"one"', "age": "2"}
