"""Toxicity, quality rules and main text of pages; and the pipeline on odd tables."""

from __future__ import annotations

import random
import time

import corpus_pipeline
from pulsegrid.llm import html_text, quality, toxicity
from pulsegrid.llm.tokens import folder
from tests.llm.test_duplicates import documents, words


def test_classifier_on_texts_it_has_not_seen(spark):
    # Invented texts; "grumbleworth" stands in for abuse.
    rng = random.Random(11)
    toxic = [i % 4 == 0 for i in range(600)]
    texts = [f"{words(rng, 30)} grumble{rng.choice(['worth', 'worths'])} {words(rng, 30)}" if t else words(rng, 60) for t in toxic]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic[:400])], "doc_id long, toxic int")
    scored = docs.select("doc_id", toxicity.fit(docs, labels).score("text").alias("score")).where("doc_id >= 400")
    assert sum((r["score"] >= 0.5) == toxic[r["doc_id"]] for r in scored.collect()) >= 195
    odd = documents(spark, [None, "", "x", "a b " * 400_000])
    for some in (labels.limit(0), labels.where("toxic = 1")):
        scores = [r[0] for r in odd.select(toxicity.fit(docs, some).score("text")).collect()]
        assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)


def test_text_counts():
    assert quality.text_counts("") == (0, 0, 0, 0, 0)
    assert quality.text_counts("a b\na b\n \n \né#") == (5, 6, 1, 1, 0)
    assert quality.text_counts("a b c x a b c") == (7, 7, 0, 0, 6)
    assert quality.repeated_words(["a"] * 5) == 5


def test_quality_rejects_what_its_language_does_not_look_like(spark):
    rng = random.Random(12)
    common = "the of and to in that was for with his from they have this had not but what all were when".split()
    good = [" ".join(rng.choices(common, k=200)) for _ in range(60)]
    junk = " ".join(f"{w}%#{rng.randint(0, 99)}$&" for w in rng.choices(common, k=200))
    rows = {r["doc_id"]: r for r in quality.judge(documents(spark, [None, "", junk, *good]), folder()).collect()}
    assert [rows[i]["base_failed"] for i in range(4)] == [True, True, False, False]
    assert not rows[2]["kept"] and sum(rows[i]["kept"] for i in range(3, 63)) >= 57
    assert quality.judge(documents(spark, []), folder()).isEmpty()


# Invented pages: one with landmarks, one of plain blocks, some broken.
PAGE = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href="/">Home</a></nav>
<div class="cookie-notice">We use cookies</div><article><h1>Fish &amp; chips</h1><p>One <b>two</b>
three<br>four<p>Five<div class='ad'>Buy</div></article><section id=comments><p>First!</section><footer>&copy;</footer>"""


def test_main_text_of_marked_and_plain_pages():
    assert html_text.main_texts([PAGE]) == ["Fish & chips\nOne two three four\nFive"]
    rng = random.Random(13)
    bodies = [words(rng, 40) for _ in range(10)]
    plain = [f"<div>Our big menu</div><div>{b}</div><div>All rights kept by us</div>" for b in bodies]
    assert html_text.main_texts(plain) == bodies


def test_copies_and_common_phrases_are_no_boilerplate():
    rng = random.Random(14)
    bodies = [words(rng, 40) for _ in range(10)] + [words(rng, 40)] * 3
    plain = [f"<div>Our big menu</div><div>{b}</div><div>All rights kept by us</div>" for b in bodies]
    assert html_text.main_texts(plain) == bodies
    phrases = [words(rng, 4) for _ in range(6)]
    bodies = [" ".join(rng.sample(phrases, 6)) for _ in range(12)]
    assert html_text.main_texts([f"<p>{b}</p>" for b in bodies]) == bodies


def test_odd_pages(spark):
    pages = spark.createDataFrame([(0, None, None), (1, "x", ""), (2, "http://a/b", "<p>a < b <p"), (3, "http://a/c", "<!-- x"),
                                   (4, "HTTP://A/d", "<div class=\"a>b")], "page_id long, url string, html string")
    rows = {r["page_id"]: r for r in html_text.extract(pages).collect()}
    assert [rows[i]["text"] for i in range(4)] == ["", "", "a < b", ""] and len(rows) == 5
    assert html_text.extract(pages.limit(0)).isEmpty()


def test_pipeline_on_odd_tables(spark, odd_dir):
    pieces = corpus_pipeline.run(spark, odd_dir)
    assert pieces.where("length between 1 and 1024").count() == pieces.count() > 100


def plain_pages(spark, n, size, partitions):
    """Invented pages of one host without landmarks: a menu, a text and a footer each."""
    rng = random.Random(14)
    rows = [(i, "http://one.host/", f"<div>Our big menu</div><div>{words(rng, size)}</div><div>All rights kept</div>") for i in range(n)]
    return spark.createDataFrame(rows, "page_id long, url string, html string").repartition(partitions)


def test_texts_do_not_depend_on_partitions(spark):
    one, many = ({r["page_id"]: r["text"] for r in html_text.extract(plain_pages(spark, 60, 30, n), group=20).collect()} for n in (1, 50))
    assert one == many and len(one) == 60
    assert all(len(text.split()) == 30 for text in one.values())


def test_pages_of_any_size_alone_on_a_host():
    for n in range(31):
        text = " ".join(["word"] * n)
        assert html_text.main_texts([f"<nav>Home</nav><article><p>{text}</p></article>"]) == [text]
        assert html_text.main_texts([f"<div>{text}</div>"]) == [text]


def test_unclosed_tags_take_no_time():
    start = time.monotonic()
    for piece in ("<b>x</i>", "<div>x</p>", "<b><div>x</div>"):
        assert len(html_text.main_texts([piece * 100_000])[0]) >= 100_000
    assert time.monotonic() - start < 60
