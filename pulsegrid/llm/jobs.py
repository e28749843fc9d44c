"""The operators applied to whole tables with production parameters.

Each job is a function of ``(spark, tables_dir)`` that returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm import (
    alignment,
    collocation,
    exact_dedup,
    html_text,
    mixing,
    packing,
    passages,
    quality,
    sharding,
    simhash,
    toxicity,
    url_filter,
)
from pulsegrid.llm.tables import read_table
from pulsegrid.llm.token_counts import TokenCounts
from pulsegrid.llm.tokens import BYTE_BPE, folder
from pulsegrid.session import new_run_dir


def _held_out() -> Column:
    """Every fifth document, by a checksum of its id: no model learns from it."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_classifier(spark: SparkSession, tables_dir: str, documents: DataFrame) -> toxicity.Classifier:
    """A classifier that learned from the labelled documents that are not held out."""
    return toxicity.fit(documents, read_table(spark, tables_dir, "labels").where(~_held_out()))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted."""
    documents = read_table(spark, tables_dir, "documents")
    score = toxicity_classifier(spark, tables_dir, documents).score("text")
    return (documents.select("doc_id", _held_out().alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are copies of which: doc_id, keep_id, group_size, kept, text_sha256."""
    return exact_dedup.deduplicate(read_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document among 16 equal shards, and its shard among 17."""
    return sharding.place(read_table(spark, tables_dir, "documents"), sharding.even_tree(16))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix to the target weights takes."""
    return mixing.mix(read_table(spark, tables_dir, "documents"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and its group of near-duplicates."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract(read_table(spark, tables_dir, "pages"))


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents, characters and tokens per source and language, from a new store of token counts."""
    counts = TokenCounts(spark, new_run_dir(spark, "token-counts"), folder(), BYTE_BPE)
    counts.commit("all-documents", read_table(spark, tables_dir, "documents"))
    return counts.totals()


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality.judge(read_table(spark, tables_dir, "documents"), folder())


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1,024 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), folder())


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share, exactly or nearly."""
    return passages.shared_passages(read_table(spark, tables_dir, "documents"))


# Whole hosts or parts of them, with whether their pages are taken.
URL_RULES = {"org/": True, "example.org/es/": False, "example.org/en/1": False, "com/fr/": True, "com/de/": False}


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the URL of every web page is allowed or blocked, by rule or by likeness to URLs with one."""
    return url_filter.judge(read_table(spark, tables_dir, "pages"), URL_RULES)


def token_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of the byte-level and the piece vocabulary line up in every document."""
    return alignment.align_documents(read_table(spark, tables_dir, "documents"), folder())


def phrases_per_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 best collocations of every language."""
    return collocation.collocations(read_table(spark, tables_dir, "documents"))
