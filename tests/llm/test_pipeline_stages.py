"""What the filtering steps of a corpus pipeline keep, one after another, on rows with odd values."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from telecast.llm.language import keep_known_languages
from telecast.llm.secrets_in_text import hide_secrets, without_secrets

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _language string"


def test_steps_keep_clean_rows_and_columns(spark):
    # made-up texts and a made-up password
    draw = random.Random(7)
    words = {"en": "the and that with from thing".split(), "de": "der und nicht über ein schön".split()}
    clean = [(i, " ".join(draw.choices(words[lang], k=20)), lang, None, i, "kept") for i, lang in enumerate(["en", "de"] * 40)]
    clean += [clean[0], (200, clean[1][1] + ' password="hunter22x"', None, None, None, None)]
    odd = [(100, None, "en", None, None, None), (101, "", None, None, None, None), (102, "12 34 !", None, None, None, None)]
    rows = spark.createDataFrame(clean + odd, SCHEMA)
    kept = keep_known_languages(rows)
    assert kept.schema == rows.schema
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(clean, key=repr)
    masked = without_secrets(rows)
    assert masked.schema.fieldNames() == rows.schema.fieldNames()
    want = [(r[0], r[1] and hide_secrets(r[1])) for r in clean + odd]
    assert sorted(map(tuple, masked.select("doc_id", "text").collect()), key=repr) == sorted(want, key=repr)
    assert not masked.filter(F.col("text").contains("hunter22x")).count()
    assert keep_known_languages(rows.limit(0)).count() == without_secrets(rows.limit(0)).count() == 0
