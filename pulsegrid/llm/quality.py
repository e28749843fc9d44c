"""Quality rules: basic text statistics and how well a public vocabulary fits.

A text that a tokenizer's vocabulary covers badly (few characters per token, many
characters spelled out in bytes) or that repeats few tokens (low entropy) is
rarely good prose in its language. What is usual differs between languages, so
the limits are bands per language, learned from all documents that pass the
basic rules: a text is rejected where a measure lies beyond ``width`` times the
middle half's spread outside that half. Copies of a text count once in a band.

A null text is an empty one: it has no words and fails the basic rules. A null
language is a language of its own. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsegrid.llm.tables import filled, stored
from pulsegrid.llm.tokens import piece_bpe

BLANK = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Measures with the least spread that a band assumes, so that a language with
# few or very even texts doesn't reject everything else.
FIT = {"chars_per_token": 0.02, "byte_share": 0.01, "token_entropy": 0.02}


def repeated_words(words: list) -> int:
    """Words that lie in a run of three that the text has twice or more."""
    runs = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(runs)) == len(runs):
        return 0
    times = Counter(runs)
    covered = np.zeros(len(words), bool)
    starts = np.flatnonzero([times[run] > 1 for run in runs])
    for ahead in range(3):
        covered[starts + ahead] = True
    return int(covered.sum())


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """The values of COUNTS for one text."""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(BLANK)]
    return (len(words), len(text) - sum(map(text.count, BLANK)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def vocabulary_fit(text: str, model, is_byte: np.ndarray) -> tuple[float, float, float]:
    """The values of FIT; entropy is relative to that of as many different tokens."""
    ids = np.array(model.encode(text), np.int64)
    if len(ids) < 2:
        return float(len(text)), 0.0, 1.0
    share = np.bincount(ids)
    share = share[share > 0] / len(ids)
    return (len(text) / len(ids), float(is_byte[ids].mean()),
            float(-(share * np.log2(share)).sum() / math.log2(len(ids))))


def measure(documents: DataFrame, tokenizer_dir: str) -> DataFrame:
    """doc_id, lang, and the values of COUNTS and FIT for every document."""

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, is_byte = piece_bpe(tokenizer_dir)
        for batch in batches:
            rows = [(*text_counts(t), *vocabulary_fit(t, model, is_byte)) for t in batch["text"]]
            yield pd.concat([batch[["doc_id", "lang"]], pd.DataFrame(rows, columns=[*COUNTS, *FIT], index=batch.index)],
                            axis=1)

    fields = ([documents.schema["doc_id"], documents.schema["lang"]]
              + [T.StructField(c, T.LongType()) for c in COUNTS] + [T.StructField(c, T.DoubleType()) for c in FIT])
    return documents.select("doc_id", "lang", filled("text").alias("text")).mapInPandas(measured, T.StructType(fields))


def bands(measured: DataFrame, width: float) -> DataFrame:
    """Per language the lowest and highest accepted value of each measure."""
    quartiles = (measured.select("lang", *FIT).distinct().groupBy("lang")
                 .agg(*[F.percentile_approx(c, [0.25, 0.75], 10_000).alias(c) for c in FIT]))
    limits = []
    for c, least in FIT.items():
        low, high = F.col(c)[0], F.col(c)[1]
        spread = F.greatest(high - low, F.lit(least)) * width
        limits += [(low - spread).alias(f"{c}_low"), (high + spread).alias(f"{c}_high")]
    return quartiles.select("lang", *limits)


def judge(documents: DataFrame, tokenizer_dir: str, width: float = 3.0) -> DataFrame:
    """One row per document: doc_id, COUNTS, base_failed, kept and FIT."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = stored(measure(documents, tokenizer_dir).withColumn("base_failed", failed), "quality")
    # One row per language code; a table of documents has few of them, and a
    # larger side is joined by a shuffle.
    m, b = rows.alias("m"), bands(rows.where("not base_failed"), width).alias("b")
    usual = F.lit(True)
    for c in FIT:
        usual = usual & F.col(c).between(F.col(f"{c}_low"), F.col(f"{c}_high"))
    return (m.join(b, F.col("m.lang").eqNullSafe(F.col("b.lang")), "left")
            .select("doc_id", *COUNTS, "base_failed",
                    F.when(F.col("base_failed"), False).otherwise(usual).alias("kept"), *FIT))
