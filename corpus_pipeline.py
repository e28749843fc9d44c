"""From raw documents to packed training sequences, in five stages.

Each stage takes what its predecessor kept and returns the columns of
``documents``; the last one returns the packed pieces. ``run`` stores every stage's
result in the cluster's shared folder, so a later stage neither repeats an
earlier one nor depends on the executors that computed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.llm import exact_dedup, jobs, mixing, packing, simhash
from pulsegrid.llm.tables import read_table, stored
from pulsegrid.llm.tokens import folder


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    score = jobs.toxicity_classifier(spark, tables_dir, docs).score("text")
    return docs.where(score < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    copies = exact_dedup.deduplicate(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near-duplicates."""
    groups = simhash.near_duplicates(docs, shingle=3, distance=2)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences."""
    return packing.pack_documents(docs, folder())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages on the table of documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
