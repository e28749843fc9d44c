"""Stable shards through a hierarchical weighted hash tree.

A document descends from the root to a region, a rack and a shard. On each
level every child draws an exponential number from a hash of the document's id
and the child's name, divided by the child's weight, and the smallest draw
wins. A child's share is its part of the weight, and a changed weight moves
documents only into or out of the subtree that it belongs to. A shard added as
a region of its own takes documents only into itself.

Null ids hash like any value and share one shard. Rows with the same id go to the
same shard and take slots of their own. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pulsegrid.llm.tables import filled

SLICES = 1024


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree: its number, where it stands and its weight."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(shards: int, racks: int = 2, per_rack: int = 4) -> list[Shard]:
    """Equal shards, numbered region by region and rack by rack."""
    return [Shard(n, f"region-{n // (racks * per_rack)}", f"rack-{n // per_rack}") for n in range(shards)]


def grown(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, in a region of its own."""
    number = max((s.number for s in tree), default=-1) + 1
    return [*tree, Shard(number, f"added-{number}", f"added-{number}", weight)]


def _draw(key: str, name: str, weight: float) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(name)), 11) + 1) * F.lit(2.0 ** -53)
    return -F.ln(uniform) / F.lit(float(weight))


def _descend(key: str, shards: Sequence[Shard], path: tuple[str, ...]) -> Column:
    """Shard number for a document that has reached the node ``path``."""
    if len(path) == 3:
        return F.lit(shards[0].number)
    children: dict[str, list[Shard]] = {}
    for s in shards:
        children.setdefault((s.region, s.rack, str(s.number))[len(path)], []).append(s)
    drawn = [F.struct(_draw(key, "/".join((*path, name)), sum(s.weight for s in inside)).alias("draw"),
                      _descend(key, inside, (*path, name)).alias("shard"))
             for name, inside in children.items()]
    return (F.least(*drawn) if len(drawn) > 1 else drawn[0])["shard"]


def shard_of(key: str, tree: Sequence[Shard]) -> Column:
    """Number of the shard that the document with id ``key`` belongs to."""
    shards = [s for s in tree if s.weight > 0]
    if not shards:
        raise ValueError("the tree has no shard with a weight")
    return _descend(key, shards, ())


def place(documents: DataFrame, tree: Sequence[Shard]) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    ``size`` is the text's UTF-8 bytes plus one, ``slot`` counts from 0 without
    gaps inside the shard, and ``grown_shard`` is the shard after one more joined.
    Slots are numbered inside hash slices of each shard, on top of the slices'
    row counts, so no task sorts a whole shard.
    """
    here = {"shard": shard_of("doc_id", tree), "slice": F.pmod(F.xxhash64("doc_id", F.lit("slice")), F.lit(SLICES))}
    before = (Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    # At most one row per shard and slice, so this side may be broadcast.
    starts = (documents.select("doc_id").withColumns(here).groupBy("shard", "slice").agg(F.count("*").alias("n"))
              .select("shard", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    text = filled("text")
    rows = documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                            F.crc32(text.cast("binary")).alias("text_crc32")).withColumns(here)
    rank = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("doc_id", "text_crc32", "size"))
    return (rows.withColumn("rank", rank).join(F.broadcast(starts), ["shard", "slice"])
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("start") + F.col("rank") - 1).alias("slot"),
                    shard_of("doc_id", grown(tree)).alias("grown_shard")))
