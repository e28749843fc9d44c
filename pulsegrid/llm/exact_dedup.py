"""Exact deduplication through an extendible-hash index in shared storage.

The index holds one entry per distinct text under a 64-bit key. Its directory
starts with one slot and doubles, one key bit at a time, until every bucket
holds at most ``capacity`` entries; only overfull buckets split. Each bucket is
a range of keys, owned and written by one task. Texts whose keys collide are
chained inside the bucket: the build groups rows by key and by the text
itself, so bytes decide what is equal, and the SHA-256 digest then names the
link of the chain.

Copies are counted before they are shuffled, so a text that makes up a third of
all rows costs each task one row.

Texts are equal when identical after each run of ASCII white space became one
space; null counts as the empty text. The smallest id of a group stays. Rows
with the same id and text count as copies, and all rows with the smallest id
are marked as kept. In a group whose ids are all null every row is kept. An
empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.tables import BLANKS, filled, stored


def normalised(text: str) -> Column:
    """The text with each run of white space as one space."""
    return F.regexp_replace(filled(text), BLANKS, " ")


def _slot(key: str, bits: int) -> Column:
    """The first ``bits`` bits of a key."""
    return F.shiftrightunsigned(key, 64 - bits)


def directory(entries: DataFrame, capacity: int, max_bits: int) -> DataFrame:
    """The directory: the bucket (depth, prefix) of each of the 2^max_bits slots.

    A bucket's depth is the number of key bits its entries share. It is the
    first depth at which at most ``capacity`` entries share them, or ``max_bits``.
    """
    slots = entries.groupBy(_slot("key", max_bits).alias("slot")).agg(F.count("*").alias("n"))
    nodes = (slots.select(F.explode(F.sequence(F.lit(0), F.lit(max_bits))).alias("depth"), "slot", "n")
             .withColumn("prefix", F.expr(f"shiftright(slot, {max_bits} - depth)")))
    full = (nodes.groupBy("depth", "prefix").agg(F.sum("n").alias("n"))
            .where((F.col("n") > capacity) & (F.col("depth") < max_bits)))
    # A slot's bucket lies one level below the deepest overfull bucket above it.
    depth = F.coalesce(F.max(F.when(F.col("overfull"), F.col("depth") + 1)), F.lit(0))
    return (nodes.join(full.select("depth", "prefix", F.lit(True).alias("overfull")),
                       ["depth", "prefix"], "left")
            .groupBy("slot").agg(depth.alias("depth"))
            .withColumn("prefix", F.expr(f"shiftright(slot, {max_bits} - depth)")))


def build_index(documents: DataFrame, capacity: int = 20_000, max_bits: int = 12) -> DataFrame:
    """The stored index: bucket, key, text_sha256, keep_id and group_size per distinct text."""
    entries = stored(
        documents.select("doc_id", normalised("text").alias("body"))
        .groupBy(F.xxhash64("body").alias("key"), "body")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("key", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"),
        "exact-entries")
    # At most 2^max_bits rows, so the directory may be broadcast.
    buckets = F.broadcast(directory(entries, capacity, max_bits))
    placed = (entries.withColumn("slot", _slot("key", max_bits)).join(buckets, "slot")
              .withColumn("bucket", F.format_string("%d-%d", "depth", "prefix"))
              .select("bucket", "key", "text_sha256", "keep_id", "group_size"))
    return stored(placed.repartition("bucket").sortWithinPartitions("bucket", "key"), "exact-index")


def deduplicate(documents: DataFrame, capacity: int = 20_000, max_bits: int = 12) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256."""
    index = build_index(documents, capacity, max_bits).select("key", "text_sha256", "keep_id", "group_size")
    digests = (documents.select("doc_id", normalised("text").alias("body"))
               .select("doc_id", F.xxhash64("body").alias("key"), F.sha2("body", 256).alias("text_sha256")))
    return digests.join(index, ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
