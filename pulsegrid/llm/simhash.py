"""Near-duplicate documents by SimHash fingerprints at a small bit distance.

Every text gets a 64-bit fingerprint of its word shingles. Two fingerprints
that differ in at most two bits, cut into two segments, have a segment that
differs in at most one bit. The index therefore holds each segment once as it
is and once with each of its bits as a wildcard. Fingerprints that meet under
a key are compared in full.

A key under which very many fingerprints meet would give a pair for every two
of them. Those fingerprints are instead indexed with every two of their 64 bits
as wildcards: at most four differ only there, and they are linked to the
smallest of them. That costs a fixed number of rows per fingerprint and finds exactly
the same components.

Null, empty and blank texts have the fingerprint zero, which links like any
other. Texts shorter than a shingle hash as one piece. Documents with one
fingerprint need no link between them. Rows with a null id still get a
fingerprint and a component (null if every id in it is null).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pulsegrid.llm.components import components
from pulsegrid.llm.tables import stored

SEED = 42
PIECE = 1 << 16


def fingerprint_of(text: bytes | None, shingle: int) -> int:
    """The fingerprint as a signed 64-bit integer.

    A bit is set when more than half of the shingles' hashes have it. A-Z are
    lower-cased and words end at ASCII white space.
    """
    words = (text or b"").lower().split()
    count = max(len(words) - shingle + 1, 1) if words else 0
    ones = np.zeros(64, np.int64)
    for at in range(0, count, PIECE):
        part = words[at:min(at + PIECE, count) + shingle - 1]
        pieces = zip(*(part[k:] for k in range(shingle)), strict=False) if len(part) >= shingle else [part]
        hashes = b"".join([xxhash.xxh64_digest(b" ".join(piece), SEED) for piece in pieces])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle: int) -> Column:
    """The text's fingerprint as a long column."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint_of(t, shingle) for t in texts], dtype="int64")

    return of(text.cast("binary"))


def _segment_keys() -> Column:
    """Keys of a fingerprint: each half as it is, and with each bit cleared.

    ``wild`` is the cleared bit (-1: none) and ``was`` what it held, so that a
    pair meets once: under the exact half, or under the one bit that differs.
    """
    half = {0: F.col("print").bitwiseAND(0xFFFFFFFF), 1: F.shiftrightunsigned("print", 32)}
    keys = []
    for side, value in half.items():
        keys.append(F.struct(F.lit(side).alias("side"), F.lit(-1).alias("wild"),
                             value.alias("rest"), F.lit(0).alias("was")))
        keys += [F.struct(F.lit(side).alias("side"), F.lit(bit).alias("wild"),
                          value.bitwiseAND(0xFFFFFFFF ^ (1 << bit)).alias("rest"),
                          F.shiftrightunsigned(value, bit).bitwiseAND(1).cast("int").alias("was"))
                 for bit in range(32)]
    return F.array(*keys)


def _links_by_segment(met: DataFrame, distance: int) -> DataFrame:
    a, b = met.alias("a"), met.alias("b")
    same_key = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("side", "wild", "rest")]
    once = F.when(F.col("a.wild") < 0, F.col("a.print") < F.col("b.print")).otherwise(
        F.col("a.was") < F.col("b.was"))
    apart = F.bit_count(F.col("a.print").bitwiseXOR(F.col("b.print")))
    return (a.join(b, same_key).where(once & (apart <= distance))
            .select(F.col("a.print").alias("a"), F.col("b.print").alias("b")))


def _links_by_wildcards(prints: DataFrame, distance: int) -> DataFrame:
    """Links of fingerprints that differ in at most ``distance`` bits, without pairing them."""
    masks = [sum(1 << bit for bit in bits) for bits in combinations(range(64), distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    variants = (prints.select("print", F.explode(F.array(*map(F.lit, signed))).alias("mask"))
                .withColumn("rest", F.col("print").bitwiseAND(F.bitwise_not("mask"))))
    # A group holds at most 2^distance fingerprints.
    groups = variants.groupBy("mask", "rest").agg(F.collect_set("print").alias("prints"))
    return (groups.where(F.size("prints") > 1)
            .select(F.array_min("prints").alias("a"), F.explode("prints").alias("b"))
            .where("a <> b").distinct())


def link_fingerprints(prints: DataFrame, distance: int = 2, crowd: int = 200) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``distance`` bits.

    ``crowd`` is the number of fingerprints under one key from which on they are
    linked by wildcards; it changes the cost, not the components.
    """
    if distance not in (1, 2):
        raise ValueError("two segments with one wildcard find distances of 1 and 2")
    keyed = prints.select("print", F.inline(_segment_keys()))
    by_key = Window.partitionBy("side", "wild", "rest")
    met = stored(keyed.withColumn("n", F.count("*").over(by_key)).where("n > 1"), "simhash-keys")
    crowded = met.where(F.col("n") > crowd).select("print").distinct()
    return (_links_by_segment(met.where(F.col("n") <= crowd), distance)
            .union(_links_by_wildcards(crowded, distance)))


def near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 2,
                    crowd: int = 200) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest id reachable over links between fingerprints
    at most ``distance`` bits apart.
    """
    prints = stored(documents.select("doc_id", fingerprint(F.col("text"), shingle).alias("print")),
                    "fingerprints")
    owners = stored(prints.groupBy("print").agg(F.min("doc_id").alias("owner")), "fingerprint-owners")
    linked = components(link_fingerprints(owners.select("print"), distance, crowd))
    groups = (owners.join(linked, F.col("print") == F.col("node"), "left")
              .select("print", "owner", F.coalesce("component", "print").alias("component")))
    smallest = groups.groupBy("component").agg(F.min("owner").alias("component_id"))
    named = groups.join(smallest, "component").select("print", "component_id")
    return prints.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
