"""Turns the documents of a crawl into token files, one written stage after another.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written to the shared checkpoint folder and read back for the next stage. All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.contamination import find_passages
from tidemark.llm.mixing import take_mix
from tidemark.llm.near_copies import find_near_copies
from tidemark.llm.quality import score_quality
from tidemark.llm.queries import GOOD_ENOUGH, mix_plan, quality_model, token_index
from tidemark.sinks.files import materialize
from tidemark.sources.tables import read_table

# Fewer words in a row are everyday phrases and no sign of a leak, unless they are all that a document has.
EVERYDAY_WORDS = 5


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return score_quality(docs, quality_model(docs, folder), out_col="__score") \
        .where(F.col("__score") >= GOOD_ENOUGH).drop("__score")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Rows are told apart by a number, so repeated ids are no trouble. The numbers are written
    once: another read may split the files differently and number the rows anew.
    """
    numbered = materialize(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    found = find_near_copies(numbered.select(F.struct("doc_id", "__row").alias("key"), "text"), id_col="key")
    first = found.where("key = component_id").select(F.col("key.__row").alias("__row"))
    return numbered.join(first, "__row", "left_semi").drop("__row")


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark, and that are not as a whole one of its shorter items."""
    found = find_passages(docs, read_table(spark, folder, "benchmark"))
    length = lambda span: span["end"] - span["first"]
    leaks = F.exists("spans", lambda span: (length(span) >= EVERYDAY_WORDS) | (length(span) == F.col("n_words")))
    return found.where(~leaks).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or cut so that each source comes near its target number of words."""
    return take_mix(docs, mix_plan(docs)).withColumn("n_chars", F.length("text").cast("long"))


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of each document in the token files that this stage writes."""
    return token_index(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` in ``sf_dir`` and returns the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
