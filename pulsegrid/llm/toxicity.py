"""Toxicity classifier: a linear model on character n-grams.

Every text is a set of hashed character n-grams. Each n-gram's value is its
naive Bayes log-count ratio between toxic and other training texts, and a
logistic regression on those values learns how far to trust each one. N-grams
that are about as frequent in both classes get no weight, so a long harmless
text does not drown a few abusive words.

The classifier is fitted on at most ``max_rows`` labelled texts, picked by a
hash of their id. Whole texts are used for fitting and for scoring. A null or
empty text has no n-grams and scores the base rate. Where no label is usable,
or all labels agree, the score is that class's smoothed rate for every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.tables import filled

ORDERS = (4, 5, 6)
BITS = 18
CHUNK = 1 << 20


def _buckets(text: str, seen: np.ndarray) -> np.ndarray:
    """Hash buckets of the text's n-grams, each once; ``seen`` is all-false scratch."""
    padded = f" {' '.join(text.lower().split())} "
    # Long texts go through in overlapping chunks, so memory stays flat.
    for at in range(0, len(padded), CHUNK):
        part = padded[at:at + CHUNK + ORDERS[-1] - 1]
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        rolled = codes
        for n in range(2, min(ORDERS[-1], len(codes)) + 1):
            rolled = rolled[:-1] * np.uint32(0x9E3779B1) + codes[n - 1:]
            if n in ORDERS:
                mixed = (rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x85EBCA6B)
                seen[mixed >> np.uint32(32 - BITS)] = True
    found = np.flatnonzero(seen)
    seen[found] = False
    return found


@dataclass(frozen=True)
class Classifier:
    """Weight of each n-gram bucket, and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, text: str | Column) -> Column:
        """Probability (0 to 1) that the text is toxic."""
        weights, intercept = self.weights, self.intercept

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            seen = np.zeros(1 << BITS, bool)
            for texts in batches:
                margins = np.array([weights[_buckets(t, seen)].sum(dtype=float) for t in texts])
                yield pd.Series(_sigmoid(margins + intercept))

        return scored(filled(text))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def training_rows(documents: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """(text, toxic) of at most ``max_rows`` labelled documents.

    The picked ids are bounded by ``max_rows``, so they are broadcast and the
    texts are not shuffled. Rows with a null id or label are not used.
    """
    picked = (labels.where("doc_id is not null and toxic is not null")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    texts = documents.select("doc_id", filled("text").alias("text"))
    return texts.join(F.broadcast(picked), "doc_id").select("text", F.col("toxic").cast("int"))


def fit(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> Classifier:
    """Fit the classifier on the labelled documents."""
    rows = training_rows(documents, labels, max_rows)

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, counts, size = np.zeros(1 << BITS, bool), np.zeros((2, 1 << BITS), np.int64), [0, 0]
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                counts[int(toxic > 0)][_buckets(text, seen)] += 1
                size[int(toxic > 0)] += 1
        used = np.flatnonzero(counts.any(axis=0))
        yield pd.DataFrame({"bucket": np.append(used, -1), "clean": np.append(counts[0][used], size[0]),
                            "toxic": np.append(counts[1][used], size[1])})

    # One row per hash bucket at most, whatever the number of texts.
    tallied = (rows.mapInPandas(tally, "bucket long, clean long, toxic long")
               .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow())
    clean, toxic = np.zeros(1 + (1 << BITS)), np.zeros(1 + (1 << BITS))
    bucket = tallied["bucket"].to_numpy() + 1
    clean[bucket], toxic[bucket] = tallied["clean"].to_numpy(), tallied["toxic"].to_numpy()
    n_clean, n_toxic = clean[0], toxic[0]
    clean, toxic = clean[1:], toxic[1:]
    base = float(np.log((n_toxic + 1) / (n_clean + 1)))
    if not n_clean or not n_toxic:
        return Classifier(np.zeros(1 << BITS, np.float32), base)
    ratio = np.log((toxic + 1) / (n_toxic + 2)) - np.log((clean + 1) / (n_clean + 2))
    ratio[(clean + toxic < 3) | (np.abs(ratio) < 1)] = 0

    def telling(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(1 << BITS, bool)
        for batch in batches:
            found = (_buckets(text, seen) for text in batch["text"])
            yield pd.DataFrame({"toxic": batch["toxic"],
                                "buckets": [x[ratio[x] != 0].astype(np.int32) for x in found]})

    sample = rows.mapInPandas(telling, "toxic int, buckets array<int>").toArrow()
    buckets = sample["buckets"].combine_chunks()
    return _regress(sample["toxic"].to_numpy() > 0, np.diff(buckets.offsets.to_numpy()),
                    buckets.flatten().to_numpy(), ratio, base)


def _regress(toxic: np.ndarray, lengths: np.ndarray, bucket: np.ndarray, ratio: np.ndarray, base: float,
             penalty: float = 0.001, steps: int = 300, rate: float = 0.03) -> Classifier:
    """Logistic regression on the log-count ratios, by adaptive gradient descent.

    Text i has the next ``lengths[i]`` values of ``bucket``. Toxic texts are the rarer
    class; their errors weigh more, by the root of the classes' ratio.
    """
    row = np.repeat(np.arange(len(toxic), dtype=np.int32), lengths)
    used, at = np.unique(bucket, return_inverse=True)
    value = ratio[bucket].astype(np.float32)
    share = np.where(toxic, np.exp(-base / 2), 1.0)
    share /= share.sum()
    weights, intercept = np.zeros(len(used)), base / 2
    seen_w, seen_i = np.full(len(used), 1e-8), 1e-8
    for _ in range(steps):
        margin = np.bincount(row, weights[at] * value, len(toxic)) + intercept
        error = (_sigmoid(margin) - toxic) * share
        slope = np.bincount(at, error[row] * value, len(used)) + penalty * weights
        seen_w += slope ** 2
        seen_i += error.sum() ** 2
        weights -= rate * slope / np.sqrt(seen_w)
        intercept -= 10 * rate * error.sum() / np.sqrt(seen_i)
    full = np.zeros(1 << BITS, np.float32)
    full[used] = weights * ratio[used]
    return Classifier(full, float(intercept))
