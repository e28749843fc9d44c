"""URL filter: rules first, then a character language-model ratio.

Rules name hosts and paths to allow or to block, and the longest one that fits a
URL decides. URLs without a rule are judged by their likeness to both kinds: the
URLs that rules allow and those that rules block each train a variable-order Markov
model over characters. A character's probability after its last ``order`` characters
is smoothed with the one after the last ``order - 1``, and so on down to single
characters. The difference of both log-likelihoods per character is the score. One in five
of the URLs with a rule trains no model; they set the score from which on a URL is allowed.

The models are tables of character sequences, counted over all distinct addresses
and joined to them, so no task holds a model as a whole.

A null URL, or one without ``://``, has an empty host and path and is judged like any
other. Repeated URLs count once. If no rule allows or none blocks anything, there is nothing
to compare and URLs without a rule are allowed. An empty table gives an empty result.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.llm.tables import filled, stored

START, END = "\x02", "\x03"  # stand for the characters before and after an address
HELD_OUT = 5
KINDS = ("allow", "block")


def address(url: str) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a URL."""
    host, path = (F.regexp_extract(filled(url), r"(?s)^.*?://([^/?#]*)([^?#]*)", part) for part in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def fitting_rule(host: Column, path: Column, rules: Iterable[str]) -> Column:
    """The longest rule, such as ``example.org/docs/``, that fits a host or its parents and the path's start."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r.index("/"))):
        name, slash, start = rule.partition("/")
        same_host = (host == name) | host.endswith(f".{name}")
        fits.append(F.when(same_host & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _windows(text: Column, order: int) -> Column:
    """Each character of a text, and its end, with the ``order`` characters before it."""
    characters = F.split(F.concat(F.lit(START * order), text, F.lit(END)), "")
    return F.transform(F.sequence(F.lit(1), F.char_length(text) + 1),
                       lambda at: F.array_join(F.slice(characters, at, order + 1), ""))


def log_ratios(windows: DataFrame, order: int) -> DataFrame:
    """(window, ratio): log of a character's probability among allowed URLs over that among blocked ones.

    ``windows`` holds each distinct window with its occurrences in both kinds, ``allow`` and
    ``block``, 0 included.
    """

    def counted(length: int) -> DataFrame:
        return windows.groupBy(F.right("window", F.lit(length)).alias("gram")).agg(*[F.sum(k).alias(k) for k in KINDS])

    letters = counted(1)
    n, *totals = letters.agg(F.count("*"), *[F.coalesce(F.sum(k), F.lit(0)) for k in KINDS]).first()
    shorter = letters.select("gram", *[((F.col(k) + 1) / F.lit(total + n)).alias(f"p_{k}")
                                       for k, total in zip(KINDS, totals, strict=True)])
    for length in range(2, order + 2):
        # No more rows share a context than there are characters.
        context = Window.partitionBy(F.left("gram", F.lit(length - 1)))
        grams = counted(length).select(
            "*", F.right("gram", F.lit(length - 1)).alias("rest"),
            *[F.sum(k).over(context).alias(f"seen_{k}") for k in KINDS],
            *[F.count_if(F.col(k) > 0).over(context).alias(f"followers_{k}") for k in KINDS])
        shorter = grams.join(shorter.withColumnRenamed("gram", "rest"), "rest").select(
            "gram", *[_smoothed(k).alias(f"p_{k}") for k in KINDS])
    return shorter.select(F.col("gram").alias("window"), F.ln(F.col("p_allow") / F.col("p_block")).alias("ratio"))


def _smoothed(kind: str) -> Column:
    """A character's share after its context; the more different ones follow that, the more its shorter context counts."""
    n, seen, followers, shorter = (F.col(f"{c}{kind}") for c in ("", "seen_", "followers_", "p_"))
    return F.when(seen > 0, (n + followers * shorter) / (seen + followers)).otherwise(shorter)


def least_score(scored: DataFrame) -> float | None:
    """The score that best parts allowed from blocked URLs, both kinds weighing the same; None without both.

    ``scored`` has the columns score and allow. Only counts per hundredth of a score are collected.
    """
    steps = (scored.groupBy(F.floor(F.col("score") * 100).alias("step"))
             .agg(F.count_if("allow").alias("allow"), F.count_if(~F.col("allow")).alias("block")).orderBy("step").collect())
    allow, block = sum(s["allow"] for s in steps), sum(s["block"] for s in steps)
    if not allow or not block:
        return None
    best, kept, dropped = (-1.0, 0.0, 0.0), allow, 0
    for s in steps:
        best = max(best, (kept / allow + dropped / block, -abs(s["step"]), s["step"] / 100))
        kept, dropped = kept - s["allow"], dropped + s["block"]
    return best[2]


def judge(pages: DataFrame, rules: dict[str, bool], order: int = 5) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict (allow or block) and score.

    ``rules`` says whether each rule allows. ``score`` is the model's, for URLs with a rule too.
    """
    host, path = address("url")
    found = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    held_out = F.pmod(F.xxhash64("host", "path"), F.lit(HELD_OUT)) == 0
    addresses = stored(found.select("host", "path").distinct().select("host", "path", rule.alias("rule"), held_out.alias("held_out"),
                                     F.monotonically_increasing_id().alias("address"))
                       .withColumn("allow", F.when(F.col("rule").isNotNull(), F.col("rule").isin([r for r in rules if rules[r]]))),
                       "url-addresses")
    spots = addresses.select("address", F.explode(_windows(F.concat("host", "path"), order)).alias("window"),
                             F.when(~F.col("held_out"), F.col("allow")).alias("allow"))
    windows = stored(spots.groupBy("window").agg(F.count_if("allow").alias("allow"), F.count_if(~F.col("allow")).alias("block")),
                     "url-windows")
    ratios = spots.select("address", "window").join(log_ratios(windows, order), "window")
    scored = stored(addresses.join(ratios.groupBy("address").agg(F.avg("ratio").alias("score")), "address"), "url-scores")
    least = least_score(scored.where("held_out and allow is not null"))
    likely = F.lit(True) if least is None else F.col("score") >= least
    verdict = F.when(F.coalesce("allow", likely), "allow").otherwise("block")
    return found.join(scored, ["host", "path"]).select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")
