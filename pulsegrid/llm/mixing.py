"""Mixing sources to target weights with whole-number quotas of blocks.

Each source's words form one stream: its documents in seeded order. The mix is
counted in blocks of equally many words. Sainte-Lague apportionment gives the
blocks to the sources, always to the highest quotient target / (2 * blocks so
far + 1), so quotas are integers and within a block or so of the target. The
apportionment never takes a block back when more are given out; output shard k
of n therefore gets the difference of two totals, and every shard has integer
quotas of its own that add up to the source's.

A source's blocks start at a seeded place of its stream and go around it: a
source takes every word equally often, give or take one, and no word more than
``repeats`` times.

Sources weigh ``weights`` in turn, in code-point order, null last. Targets are
shares of all words; a target stops at ``repeats`` times its source's words and
the excess goes to the other sources by weight. A source without words has the
target 0, and an empty table gives an empty result. Documents that share an id
share its place in the order and are told apart by their text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pulsegrid.llm.tables import BLANKS, count_words, stored

SLICES = 1024
WEIGHTS = (5, 2, 1)


def targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, repeats: int = 3) -> DataFrame:
    """Add the columns weight and target to (source, source_size), one row per source.

    Sources reach their limit in the order of limit / weight. What a unit of weight
    is worth for a source and those after it grows while sources reach their
    limit and shrinks afterwards, so its largest value is the right one.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    limited = (sizes.withColumn("turn", F.row_number().over(in_order) - 1)
               .withColumn("weight", F.element_at(cycle, (F.col("turn") % len(weights) + 1).cast("int")))
               .withColumn("limit", F.lit(repeats) * F.col("source_size")))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "turn")
    before, after = (by_limit.rowsBetween(Window.unboundedPreceding, -1),
                     by_limit.rowsBetween(0, Window.unboundedFollowing))
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    unit = left / F.sum("weight").over(after)
    return (limited.withColumn("unit", unit)
            .withColumn("worth", F.max("unit").over(Window.partitionBy()))
            .withColumn("target", F.least(F.col("limit").cast("double"), F.col("worth") * F.col("weight")))
            .select("source", "source_size", "weight", "target"))


def apportion(shares: DataFrame) -> DataFrame:
    """Sainte-Lague quotas: ``shares`` (source, target, blocks) with the column quota.

    Rows with the same ``blocks`` divide that many blocks among them. Rounding the
    exact shares of somewhat fewer and somewhat more blocks bounds every quota
    from both sides. Only the quotients in between, about three per source,
    compete for the blocks still to be given.
    """
    division = Window.partitionBy("blocks")

    def rounded(seats: Column) -> Column:
        exact = F.col("target") * F.greatest(seats, F.lit(0)) / F.col("total")
        return F.when(F.col("total") > 0, F.floor(exact + 0.5)).otherwise(0)

    bounds = (shares.withColumn("total", F.sum("target").over(division))
              .withColumn("sources", F.count("*").over(division))
              .withColumn("low", rounded(F.col("blocks") - F.col("sources")))
              .withColumn("high", rounded(F.col("blocks") + F.col("sources")))
              .withColumn("open", F.col("blocks") - F.sum("low").over(division)))
    by_quotient = division.orderBy((F.col("target") / (2 * F.col("k") + 1)).desc(), F.col("source").asc_nulls_last())
    won = (bounds.where("high > low")
           .select("blocks", "source", "open", "target", F.explode(F.sequence("low", F.col("high") - 1)).alias("k"))
           .withColumn("place", F.row_number().over(by_quotient)).where("place <= open")
           .groupBy("blocks", "source").agg(F.count("*").alias("won")))
    b, w = bounds.alias("b"), won.alias("w")
    same = (F.col("b.blocks") == F.col("w.blocks")) & F.col("b.source").eqNullSafe(F.col("w.source"))
    return b.join(w, same, "left").select(
        "b.source", "b.target", "b.blocks", (F.col("low") + F.coalesce("won", F.lit(0))).cast("long").alias("quota"))


def plan(sizes: DataFrame, block_words: int, repeats: int, shards: int, seed: int,
         weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """Per source: its target, its quota in each shard, and where in its stream to begin.

    ``quotas`` holds the running totals of the source's blocks over the shards,
    ``words`` what the source gives in all.
    """
    goal = targets(sizes, weights, repeats)
    all_blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words)
    upto = F.explode(F.sequence(F.lit(1), F.lit(shards)))
    quotas = (apportion(goal.withColumn("all", all_blocks).select("source", "target", "all", upto.alias("shard"))
                        .select("source", "target", F.floor(F.col("all") * F.col("shard") / shards).alias("blocks"))
                        .distinct())
              .groupBy("source").agg(F.sort_array(F.collect_list("quota")).alias("quotas")))
    g, q = goal.alias("g"), quotas.alias("q")
    return (g.join(q, F.col("g.source").eqNullSafe(F.col("q.source")))
            .select("g.source", "source_size", "target", "quotas")
            .withColumn("words", F.least(F.array_max("quotas") * block_words, F.col("source_size") * repeats))
            .withColumn("begin", F.when(F.col("source_size") > 0, F.pmod(
                F.xxhash64("source", F.lit(seed)), F.col("source_size"))).otherwise(0)))


def _measured(documents: DataFrame, seed: int, *more: Column) -> DataFrame:
    """Size and place in the seeded order of every document, and the columns ``more``.

    Documents are ordered inside hash slices of their source.
    """
    turn = F.xxhash64("doc_id", F.lit(seed))
    return documents.select("doc_id", "source", count_words("text").alias("size"), F.xxhash64("text").alias("text_hash"),
                            turn.alias("turn"), F.pmod(turn, F.lit(SLICES)).alias("slice"), *more)


def _taken(rows: DataFrame, slices: DataFrame, block_words: int, repeats: int, shards: int, seed: int,
           weights: Sequence[float]) -> DataFrame:
    """``rows`` with the words that the mix takes; ``slices`` has the words of each slice.

    A document's place in its source's stream is its place in the slice on top of
    the words in earlier slices, so no task holds a whole source.
    """
    sizes = slices.groupBy("source").agg(F.sum("words_here").alias("source_size"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    s = slices.withColumn("start", F.coalesce(F.sum("words_here").over(earlier), F.lit(0))).alias("s")
    p = plan(sizes, block_words, repeats, shards, seed, weights).alias("p")
    guide = (s.join(p, F.col("s.source").eqNullSafe(F.col("p.source")))
             .select(F.col("s.source").alias("of"), F.col("slice").alias("part"), "start", "source_size", "target",
                     "quotas", "words", "begin"))
    inside = (Window.partitionBy("source", "slice").orderBy("turn", "doc_id", "text_hash")
              .rowsBetween(Window.unboundedPreceding, -1))
    ahead = F.coalesce(F.sum("size").over(inside), F.lit(0))

    def clipped(place: Column) -> Column:
        return F.greatest(F.lit(0), F.least(F.col("size"), place - F.col("at")))

    # The last, partial turn around the stream covers [begin, stop), and goes on
    # from the stream's start when it runs past the end.
    some = F.col("source_size") > 0
    first = F.greatest("at", F.when(F.col("at") + F.col("size") > F.col("begin"), F.col("begin")).otherwise(0))
    behind = F.pmod(first - F.col("begin"), F.col("source_size"))
    return (rows.withColumn("ahead", ahead)
            .join(guide, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("part")))
            .withColumn("at", F.col("start") + F.col("ahead"))
            .withColumn("stop", F.when(some, F.col("begin") + F.col("words") % F.col("source_size")).otherwise(0))
            .withColumn("passes", F.when(some, F.floor(F.col("words") / F.col("source_size"))).otherwise(0))
            .withColumn("from_1", clipped(F.col("begin"))).withColumn("to_1", clipped(F.col("stop")))
            .withColumn("to_2", clipped(F.col("stop") - F.col("source_size")))
            .withColumn("taken", F.col("passes") * F.col("size") + F.col("to_1") - F.col("from_1") + F.col("to_2"))
            .withColumn("shard", F.when(F.col("taken") > 0, F.size(F.filter(
                "quotas", lambda quota: quota <= F.floor(behind / block_words))))))


def _words_by_slice(rows: DataFrame) -> DataFrame:
    return rows.groupBy("source", "slice").agg(F.sum("size").alias("words_here"))


def mix(documents: DataFrame, block_words: int = 16, repeats: int = 3, shards: int = 16, seed: int = 7,
        weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken, and which words.

    The mix holds the whole text ``passes`` times and once more the words
    [from_1, to_1) and [0, to_2); ``taken`` counts them all. ``shard`` is the output
    shard that gets the document's first taken word (null: nothing is taken).
    """
    rows = stored(_measured(documents, seed), "mix-sizes")
    return (_taken(rows, _words_by_slice(rows), block_words, repeats, shards, seed, weights)
            .select("doc_id", "size", "source_size", "target", "taken", "shard", "passes", "from_1", "to_1", "to_2"))


def mixed_documents(documents: DataFrame, block_words: int = 16, repeats: int = 3, shards: int = 16, seed: int = 7,
                    weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """The mix itself: the rows of ``documents``, each as often as it is taken.

    A document taken in part has its words joined by single spaces. Documents of
    which nothing is taken, those without words among them, are not in the mix.
    A column n_chars follows the text; all others stay as they are.
    """
    slices = stored(_words_by_slice(_measured(documents, seed)), "mix-slices")
    rows = _taken(_measured(documents, seed, F.struct("*").alias("doc")), slices, block_words, repeats, shards, seed, weights)
    pieces = F.expr("filter(concat(array_repeat(struct(0L as a, size as b), int(passes)),"
                    " array(struct(from_1 as a, to_1 as b), struct(0L as a, to_2 as b))), x -> x.b > x.a)")
    words = F.split(F.regexp_replace("doc.text", f"^{BLANKS}", ""), BLANKS)
    length = F.col("piece.b") - F.col("piece.a")
    text = F.when(length == F.col("size"), F.col("doc.text")).otherwise(
        F.array_join(F.slice(words, F.col("piece.a").cast("int") + 1, length.cast("int")), " "))
    changed = {"text": text, "n_chars": F.length(text)}
    return rows.select("doc", "size", F.explode(pieces).alias("piece")).select(
        *[changed.get(f.name, F.col(f"doc.`{f.name}`")).cast(f.dataType).alias(f.name) for f in documents.schema])
