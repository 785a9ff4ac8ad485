"""Turning raw documents into training sequences, one written table after another.

Each stage is a function of the session, the documents that the stage before it
kept, and the data folder. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telecast.llm.common import stored
from telecast.llm.exact_copies import mark_copies
from telecast.llm.language import keep_known_languages
from telecast.llm.near_copies import mark_near_copies
from telecast.llm.packing import pack_documents
from telecast.llm.pieces import read_model, vocabulary_path
from telecast.llm.secrets_in_text import without_secrets
from telecast.session import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no language."""
    return keep_known_languages(docs)


def one_of_each(docs: DataFrame, mark) -> DataFrame:
    """The rows that `mark` keeps. Rows get a number that holds even where ids repeat."""
    numbered = stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_id")), "numbered")
    marks = mark(numbered.select("row_id", "row.doc_id", "row.text"))
    dropped = stored(marks.filter(~F.col("kept")).select("row_id"), "dropped")
    return numbered.join(dropped, "row_id", "left_anti").select("row.*")


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return one_of_each(docs, mark_copies)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each(docs, mark_near_copies)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask passwords, tokens and keys."""
    return without_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in a training sequence."""
    return pack_documents(docs, read_model(vocabulary_path()))


#: Documents that a Python worker gets at once.
ROWS_AT_ONCE = 1_000
STAGES = [("languages", known_languages), ("exact_copies", exact_copies), ("near_copies", near_copies), ("secrets", secrets), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed sequences' parts."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline_{name}", ROWS_AT_ONCE)
    return docs
