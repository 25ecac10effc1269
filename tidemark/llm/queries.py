"""The operations applied to the tables of a folder.

Each function takes a session and a folder with ``documents``, ``pages``,
``labels``, ``benchmark`` and ``embeddings`` tables and covers every row and whole text.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.contamination import find_passages
from tidemark.llm.exact_copies import find_exact_copies
from tidemark.llm.licences import scan_licences
from tidemark.llm.main_text import extract_main_text
from tidemark.llm.mixing import per_row, plan_mix
from tidemark.llm.near_copies import find_near_copies
from tidemark.llm.quality import QualityModel, fit_quality, score_quality
from tidemark.llm.repeated_passages import cut_repeated_passages
from tidemark.llm.source_audit import audit_sources
from tidemark.llm.token_counts import count_tokens
from tidemark.llm.token_files import read_tokens, write_token_files
from tidemark.llm.url_rules import judge_urls
from tidemark.llm.vector_codes import compress_vectors
from tidemark.sinks.files import materialize
from tidemark.sources.tables import read_table

# A document is kept when the chance of a good label is at least this high.
GOOD_ENOUGH = 0.3
# Documents with more tokens do not fit a training sequence.
TOKEN_LIMIT = 2048
# Host, path and verdict; the longest rule that fits a URL decides.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]
# Sources weigh 3, 1 and 2 in turn, and the mix repeats them to 150 % of their size.
SOURCE_WEIGHTS, MIX_RATIO, MOST_REPEATS, MIX_BLOCK_WORDS = (3, 1, 2), 1.5, 2.0, 16


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_weight() -> Column:
    """A source's weight by its place in code-point order."""
    return F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), (F.col("place") % len(SOURCE_WEIGHTS) + 1).cast("int"))


def mix_plan(docs: DataFrame) -> DataFrame:
    """The mix of documents by source that training uses."""
    return plan_mix(docs, source_weight(), MIX_RATIO, MOST_REPEATS, MIX_BLOCK_WORDS)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its words, its source's words and target, and the words that the mix takes."""
    return per_row(mix_plan(read_table(spark, folder, "documents"))).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page, the host and path of its URL, the rule that decides on it and the verdict."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words repeat benchmark passages and the items they come from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["first"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"), "spans")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page, its main text and that text's length."""
    return extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html")) \
        .withColumn("n_chars", F.length("text").cast("long"))


def token_index(docs: DataFrame) -> DataFrame:
    """Writes the documents as token files and returns, from the files, where each one lies.

    ``ids_crc32`` is the checksum of a document's ids as 32-bit little-endian integers.
    """
    files = write_token_files(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return read_tokens(files).select(F.col("id").alias("doc_id"), "start",
                                     (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files and returns, per document, its place, size and checksum in them."""
    return token_index(read_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its fingerprint and the smallest id among the near copies it is linked to."""
    return find_near_copies(read_table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its bytes and tokens, and whether it is too long for a training sequence."""
    counts = count_tokens(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counts.withColumnRenamed("id", "doc_id").withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids whose labels are kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def quality_model(docs: DataFrame, folder: str) -> QualityModel:
    """The quality classifier, learned from the labels that are not held out."""
    labels = read_table(docs.sparkSession, folder, "labels")
    return fit_quality(docs, labels.where(~held_out(F.col("doc_id"))))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the chance that it is of good quality and the decision to keep it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(docs, quality_model(docs, folder))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= GOOD_ENOUGH).cast("int").alias("predicted"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, which of the equal texts stays and how many there are."""
    return find_exact_copies(read_table(spark, folder, "documents"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the licence that its text is and the licences that its lines name."""
    return scan_licences(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much of it repeats earlier documents and a digest of what is left."""
    cut = cut_repeated_passages(read_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["first"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Per source of a language, how far it is from every other one and which words set it apart most."""
    return audit_sources(read_table(spark, folder, "documents"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector, its code and how much it loses, beside the loss of all vectors with its label."""
    found = compress_vectors(read_table(spark, folder, "embeddings"))
    numbers = ",".join(map(str, found.codebooks.reshape(-1).tolist()))
    # The written sums are small enough to be sent to the codes, which then stay where they are.
    by_label = materialize(found.codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors") \
        .withColumnRenamed("label", "of")
    return found.codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))
