"""Very long or broken inputs finish quickly and keep their results.  All inputs are made up."""

from __future__ import annotations

import time

import pytest

from berthwise.llm import main_text, near_duplicates, personal_data, revisits


def test_repeated_schemes_and_stray_tags_take_linear_time():
    start = time.process_time()
    assert not any(personal_data.find_spans("http://" * 100_000).values())
    page = "<div>" * 20_000 + "</span>" * 20_000 + "<p>text"
    main_text.main_text(page)
    assert time.process_time() - start < 20
    assert personal_data.find_spans("see http://user:pw@host.example/x")["uri"]


@pytest.mark.parametrize("broken", ["<![foo]>", "<![ x", "<![if !IE]>", "<![CDATA[ x ]]>", "<!x", "<!["])
def test_unknown_markup_leaves_the_article(broken):
    article = "The ship that left the harbour in the morning was back by the evening, and all of the crew were on it."
    assert article in main_text.main_text(f"<article><p>{article}</p>{broken}</article>")
    assert article in main_text.main_text(f"{broken}><article><p>{article}</p></article>")


def test_pages_that_differ_in_a_parameter_stay_apart(spark):
    urls = spark.createDataFrame([("http://host.example/a?ref=main",), ("http://host.example/a?ref=dev",)], "url string")
    assert urls.select(revisits.canonical_url(urls.url)).distinct().count() == 2


def test_different_texts_under_one_id_stay(spark):
    rows = [(1, "one text of its own"), (1, "another text altogether"), (1, "another text altogether")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert near_duplicates.keep_first_of_groups(documents).count() == 2
