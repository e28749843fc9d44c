"""Collocation mining: phrases whose words stand together far more often than by chance.

Texts are parsed into chunks that their own content delimits: wherever a hash of four
words in a row triggers, one chunk ends with these words and the next one begins with
them. Equal passages fall into equal chunks, whatever stands around them, so the
dictionary of different chunks with their frequencies is smaller than the corpus. Phrases
are counted inside each chunk once and weighted by its frequency. A phrase that begins in the
words two chunks share belongs to the second one alone.

Only phrases of frequent parts are counted: first the words, then pairs of frequent
words, then three words whose pairs are frequent, then longer phrases of such threes. What is frequent travels to the
tasks as a bit map of hashes with a fixed largest size. When it fills up, more phrases
are counted than needed, but none is missed, and the last count compares the phrases themselves.

Only A-Z are lower-cased. Punctuation and line breaks end a phrase. Null texts are
empty, and a null language is ``und``. Repeated rows count as often as they occur. A
very long text is parsed into chunks like any other. An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.llm.tables import filled, stored

LONGEST = 5  # words of a phrase
OVERLAP = LONGEST - 1  # words that neighbouring chunks share
EVERY = 24  # words from one trigger to the next, on average
BREAK = b"\n"  # stands between two pieces that no phrase spans
_PLAIN = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n\n\n\n\n\n\n\n\n ")
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)
STEP = 31  # factor of a word's hash for each word behind it
BITS = 27  # of the largest bit map's size


def words_of(text: str) -> list[bytes]:
    """The lower-cased words of a text, with a BREAK wherever a piece ends."""
    return [w for w in text.encode().lower().translate(_PLAIN).replace(BREAK, b" \n ").split(b" ") if w]


def chunks_of(words: list[bytes]) -> list[bytes]:
    """The chunks of a text. Each but the last ends with the first OVERLAP words of the next."""
    hashes = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    n = max(len(words) - OVERLAP + 1, 0)
    window = sum((hashes[k:k + n] * _FACTORS[k] for k in range(OVERLAP)), np.zeros(n, np.uint32))
    starts = np.flatnonzero((window ^ window >> np.uint32(15)) % np.uint32(EVERY) == 0).tolist()
    if not starts or starts[0]:
        starts.insert(0, 0)
    return [b" ".join(words[i:j + OVERLAP]) for i, j in pairwise(starts)] + [b" ".join(words[starts[-1]:])]


def parse(documents: DataFrame) -> DataFrame:
    """The dictionary: lang, chunk, last (whether it ends a text) and its frequency n."""

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [chunks_of(words) if (words := words_of(text)) else [] for text in batch["text"]]
            sizes = np.array([len(f) for f in found])
            last = np.zeros(sizes.sum(), bool)
            last[np.cumsum(sizes)[sizes > 0] - 1] = True
            yield pd.DataFrame({"lang": np.repeat(batch["lang"].to_numpy(), sizes),
                                "chunk": list(chain.from_iterable(found)), "last": last})

    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), filled("text").alias("text"))
    return (texts.mapInPandas(chunks, "lang string, chunk binary, last boolean")
            .groupBy("lang", "chunk", "last").agg(F.count("*").alias("n")))


class Words:
    """The words of some chunks of one language, one after the other, with a BREAK after each chunk."""

    def __init__(self, lang: str, chunks: pd.DataFrame) -> None:
        self.text = b" \n ".join([*chunks["chunk"], b""])
        # Each word reaches to the next one's start, with the blank between them.
        self.starts = np.append(0, np.flatnonzero(np.frombuffer(self.text, np.uint8) == ord(" ")) + 1)
        words = pa.Array.from_buffers(pa.large_binary(), len(self.starts) - 1,
                                      [None, pa.py_buffer(self.starts), pa.py_buffer(self.text)]).dictionary_encode()
        self.different = [w[:-1] for w in words.dictionary.to_pylist()]
        self.ids = words.indices.to_numpy().astype(np.int64)
        self.is_break = self.ids == self.different.index(BREAK)
        seed = zlib.crc32(lang.encode())
        self.hashes = np.array([zlib.crc32(w, seed) for w in self.different], np.int64)[self.ids]
        # What begins in the words shared with the next chunk counts there.
        ends = np.searchsorted(self.starts, np.cumsum(chunks["chunk"].str.len().to_numpy() + len(b" \n ")))
        self.weights = np.repeat(chunks["n"].to_numpy(), np.diff(ends, prepend=0))
        ends = ends[~chunks["last"].to_numpy()] - 1
        for k in range(1, OVERLAP + 1):
            self.weights[ends - k] = 0

    def places(self, words: int, known: list[np.ndarray]) -> np.ndarray:
        """Where phrases of so many words begin whose parts are frequent.

        ``known`` holds the bit maps of frequent phrases of one word, two words and so on.
        """
        may, hashes = ~self.is_break, self.hashes
        for n in range(1, words + 1):
            if n > 1:
                may = may[:-1] & may[1:]
                hashes = hashes[:-1] * STEP + self.hashes[n - 1:]
            if n <= len(known):
                may &= _in_map(known[n - 1], hashes)
        return np.flatnonzero(may & (self.weights[:len(may)] > 0))


def _counted(dictionary: DataFrame, count, schema: str, size: int) -> DataFrame:
    """``count`` applied to the words of about ``size`` characters of one language at a time."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, length = [], 0
        for batch in batches:
            held.append(batch)
            length += batch["chunk"].str.len().sum()
            if length >= size:
                yield from counts(pd.concat(held))
                held, length = [], 0
        if length:
            yield from counts(pd.concat(held))

    def counts(chunks: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for lang, same in chunks.groupby("lang"):
            yield count(lang, Words(lang, same))

    return dictionary.mapInPandas(rows, schema)


def _sums(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys and the sum of each one's weights."""
    codes, different = pd.factorize(keys)
    return different, _weighed(codes, weights, len(different))


def _weighed(codes: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """The sum of weights of each code from 0 to ``n`` - 1; exact up to 2 ** 53."""
    return np.bincount(codes, weights, n).astype(np.int64)


def bit_map(hashes: DataFrame) -> np.ndarray:
    """Bits set at the hashes (column ``hash``, from 0), modulo their number, a power of two.

    There are some 32 bits for each hash, and 2 ** BITS at most. They reach the driver as whole numbers of 32 bits.
    """
    bits = min(max(hashes.count(), 2048).bit_length() + 5, BITS)
    at = F.pmod("hash", F.lit(1 << bits))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(at, F.lit(32)).cast("int"))
    parts = hashes.groupBy(F.shiftright(at, 5).alias("part")).agg(F.bit_or(bit).alias("set")).toPandas()
    found = np.zeros(1 << bits - 5, np.uint32)
    found[parts["part"].to_numpy(np.int64)] = parts["set"].to_numpy(np.int64)
    return found


def _in_map(found: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes & (32 * len(found) - 1)
    return (found[at >> 5] >> (at & 31).astype(np.uint32) & np.uint32(1)).astype(bool)


def count_phrases(dictionary: DataFrame, least: int, size: int) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, words, f) of phrases with ``least`` occurrences or more, single words too, and (lang, n)."""

    def single(lang: str, text: Words) -> pd.DataFrame:
        f = _weighed(text.ids, np.where(text.is_break, 0, text.weights), len(text.different))
        return pd.DataFrame({"lang": lang, "phrase": [w.decode() for w in text.different], "f": f})[f > 0]

    words = stored(_counted(dictionary, single, "lang string, phrase string, f long", size)
                   .groupBy("lang", "phrase").agg(F.sum("f").alias("f")), "corpus-words")
    frequent = words.where(F.col("f") >= least).select("lang", "phrase", F.lit(1).alias("words"), "f")
    known = [bit_map(frequent.select(_phrase_hash().alias("hash")))]

    def pairs(lang: str, text: Words) -> pd.DataFrame:
        at = text.places(2, known)
        keys, n = _sums(text.hashes[at] * STEP + text.hashes[at + 1], text.weights[at])
        return pd.DataFrame({"hash": keys, "n": n})

    known.append(bit_map(stored(_counted(dictionary, pairs, "hash long, n long", size).groupBy("hash")
                                .agg(F.sum("n").alias("n")).where(F.col("n") >= least), "frequent-pairs")))

    def phrases(*lengths: int) -> DataFrame:
        def found(lang: str, text: Words) -> pd.DataFrame:
            rows = []
            for n in lengths:
                at = text.places(n, known)
                same = text.ids[at]
                for k in range(1, n):
                    same, different = pd.factorize(same * len(text.different) + text.ids[at + k])
                # Codes are given in order of appearance.
                first = np.flatnonzero(np.diff(np.maximum.accumulate(same), prepend=-1))
                f = _weighed(same, text.weights[at], len(different))
                begins, ends = text.starts[at[first]].tolist(), (text.starts[at[first] + n] - 1).tolist()
                rows.append(pd.DataFrame({"lang": lang, "phrase": [text.text[i:j].decode() for i, j in zip(begins, ends, strict=True)],
                                          "words": n, "f": f}))
            # A column without any phrase would count as numbers.
            return pd.concat(rows).astype({"phrase": object})

        return stored(_counted(dictionary, found, "lang string, phrase string, words int, f long", size)
                      .groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f")).where(F.col("f") >= least), "phrase-counts")

    short = phrases(2, 3)
    known.append(bit_map(short.where("words = 3").select(_phrase_hash().alias("hash"))))
    return frequent.union(short).union(phrases(4, 5)), words.groupBy("lang").agg(F.sum("f").alias("n"))


def _phrase_hash() -> Column:
    """The hash of a phrase from those of its words, each with its language in front."""
    hashes = F.transform(F.split("phrase", " "), lambda w: F.crc32(F.concat("lang", w).cast("binary")))
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda so_far, h: so_far * STEP + h)


def score(a: str, n: str, left: str, right: str) -> Column:
    """1000 * a * n / (left * right), rounded down; the products may pass 64 bits."""
    a, n, left, right = (F.col(c).cast("decimal(20,0)") for c in (a, n, left, right))
    return F.call_function("div", F.lit(1000) * a * n, left * right)


def collocations(documents: DataFrame, least: int = 100, top: int = 2000, size: int = 12_000_000) -> DataFrame:
    """Each language's best phrases of two to five words: lang, rank, phrase, a, l, r, n, score.

    A phrase occurs ``a`` times, its two parts ``l`` and ``r`` times, in ``n`` words. The score is
    1000 * a * n / (l * r), rounded down, for the cut at which it is lowest. Phrases that
    never occur outside a longer one are left out.
    """
    dictionary = stored(parse(documents), "chunk-dictionary")
    counts, totals = count_phrases(dictionary, least, size)
    phrases, words = counts.where("words > 1"), F.split("phrase", " ")
    part = counts.select("lang", F.col("phrase").alias("part"), F.col("f").alias("times"))
    cuts = (phrases.select("lang", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
            .withColumn("first", F.array_join(F.slice(words, 1, F.col("k")), " "))
            .withColumn("rest", F.array_join(F.slice(words, F.col("k") + 1, F.size(words)), " "))
            .join(part.toDF("lang", "first", "l"), ["lang", "first"]).join(part.toDF("lang", "rest", "r"), ["lang", "rest"])
            .join(totals, "lang")
            .withColumn("score", score("a", "n", "l", "r")))
    lowest = (cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("words") - n + 1), lambda at: F.array_join(F.slice(words, at, n), " "))))
    within = (phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "f")
              .groupBy("lang", "phrase").agg(F.max("f").alias("longer")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (lowest.join(within, ["lang", "phrase"], "left").where("longer is null or longer < a")
            .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
