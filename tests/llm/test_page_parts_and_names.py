"""Repeated text inside articles, names that look like keys, and fingerprints of indented paragraphs."""

from __future__ import annotations

import random
import time

import pytest
from pyspark.sql import functions as F

from telecast.llm import fingerprints, page_text, secrets_in_text

PAGES = "page_id long, url string, html string"


def texts(spark, bodies: list[str]) -> list[str]:
    rows = [(i, f"http://a.test/{i}", f"<html><body><nav>Home</nav>{body}</body></html>") for i, body in enumerate(bodies)]
    return [r.text for r in page_text.extract_text(spark.createDataFrame(rows, PAGES)).orderBy("page_id").collect()]


def test_repeated_text_stays_beside_text_that_varies(spark):
    story = "<article><h1>Story {0}</h1><h2>Introduction</h2><p>It begins {0}</p><p>All prices include tax</p><div class=box><p>Call us now</p></div></article>"
    assert texts(spark, [story.format(i) for i in range(5)]) == [f"Story {i}\nIntroduction\nIt begins {i}\nAll prices include tax" for i in range(5)]


def test_doubtful_names_need_the_wrapper_to_confirm_them(spark):
    story = '<article><p>Story {0}</p><div class="related-work">Others found {0}</div><div class="share price">It rose by {0}</div><div class=related><a href=/{0}>Next story {0}</a></div><div class=share>Tell a friend</div></article>'
    assert texts(spark, [story.format(i) for i in range(5)]) == [f"Story {i}\nOthers found {i}\nIt rose by {i}" for i in range(5)]


def test_buttons_are_no_text(spark):
    assert texts(spark, [f"<article><p>One {i} <button class=x>Copy <b>it</b></button>two</p><button>open<p>three {i}</p></article>" for i in range(3)]) == [f"One {i} two\nopen\nthree {i}" for i in range(3)]


@pytest.mark.parametrize("name", ["ListObjectsV2RequestPaginatorResponse", "AbstractSingletonProxyFactoryBean2", "getUserAccountByEmailAddress3"])
def test_names_in_code_are_no_secrets(name):
    assert not secrets_in_text.find_secrets(f"the access key {name} is used")


def test_random_letters_without_digits_are_secrets():
    # made-up keys
    draw = random.Random(1)
    keys = ["".join(draw.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", k=40)) for _ in range(200)]
    assert sum(secrets_in_text.hide_secrets(f"our credential {key} here") == "our credential [secret] here" for key in keys) >= 190


def test_covered_parts_by_brute_force():
    draw = random.Random(2)
    for _ in range(300):
        spans = [secrets_in_text.Span("hex", a, a + draw.randrange(1, 9), a) for a in draw.sample(range(60), draw.randrange(8))]
        taken = secrets_in_text.Taken(spans)
        for start in range(0, 70, 3):
            end = start + draw.randrange(1, 6)
            assert taken.meets(start, end) == any(s.start < end and start < s.end for s in spans)


def test_a_megabyte_of_assignments_takes_seconds():
    # made-up tokens
    text = " ".join(f"token=abcdef{i:06d}" for i in range(50_000))
    began = time.monotonic()
    assert len(secrets_in_text.find_secrets(text)) == 50_000
    assert time.monotonic() - began < 20


def test_sums_follow_edits_of_indented_paragraphs(spark):
    draw = random.Random(3)
    rows = []
    for _ in range(60):
        parts = ["".join(draw.choices([" ", "\t", ".", ". ", "a", "bc", "ß", "\r"], k=draw.randrange(7))) for _ in range(draw.randrange(1, 5))]
        rows.append(("\n".join(parts), "\n".join(draw.sample(parts, len(parts))), parts[-1], "\n".join([*parts, parts[-1]])))
    f = fingerprints.fingerprint
    got = spark.createDataFrame(rows, "text string, shuffled string, part string, longer string").select(
        (f(F.col("text")) == f(F.col("shuffled"))).alias("order"),
        (fingerprints.with_paragraphs(f(F.col("text")), f(F.col("part"))) == f(F.col("longer"))).alias("added"),
        (fingerprints.without_paragraphs(f(F.col("longer")), f(F.col("part"))) == f(F.col("text"))).alias("removed"),
    )
    assert {tuple(r) for r in got.collect()} == {(True, True, True)}
