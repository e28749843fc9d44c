"""Alignment of the tokens of two vocabularies over the same texts.

A byte-level vocabulary (A) and a piece vocabulary (B) cut a text at different
places. Where both have a token's end, the text falls into groups: the smallest spans
that whole tokens of both sides cover. Groups are found by pointer jumping. Every
token points to the token that reaches farthest to the right among those it overlaps;
doubling all pointers at once takes every token to the last one of its group.

An A and a B token in one group are linked. How many documents of the corpus link two
ids tells which B token usually stands for an A token.

Neither vocabulary has a token that goes on past a single space between two words, so
a word has the same tokens wherever it stands. Texts are taken in parts of a few million
characters, and each different word of a part is encoded and aligned once. Pairs of ids are
counted per part before they are shuffled, so frequent ones cost a part one row.

Null and empty texts have no tokens. Nor have texts whose tokens don't spell them out
byte by byte, such as those with the character that B writes for a space. Repeated rows count as
documents of their own. A very long text is a part of its own. An empty table gives an
empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsegrid.llm.tables import filled, stored
from pulsegrid.llm.tokens import byte_bpe, piece_bpe

BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
SPACE_MARK = "▁"  # how the piece vocabulary writes a space
LINE = 500  # words encoded at once


class Vocabulary(NamedTuple):
    """A side's token bytes and their lengths, by id."""

    token: list[bytes]
    length: np.ndarray


@lru_cache(maxsize=2)
def vocabularies(where: str) -> tuple[Vocabulary, Vocabulary]:
    fast = byte_bpe(where).fast
    model, is_byte = piece_bpe(where)
    a = [fast.decode_single_token_bytes(i) for i in range(fast.n_vocab)]
    b = [bytes([int(piece[1:-1], 16)]) if is_byte[i] else piece.replace(SPACE_MARK, " ").encode()
         for i, piece in enumerate(map(model.id_to_piece, range(len(is_byte))))]
    return tuple(Vocabulary(token, np.array([len(t) for t in token])) for token in (a, b))


def groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every A and every B token, from where they end in the same bytes."""
    n = len(b_ends)
    ends = np.concatenate([b_ends, a_ends])
    # The other side's token over a token's last byte reaches farthest. A B token that
    # no A token outreaches is the last of its group and points to itself.
    farthest = np.concatenate([n + np.searchsorted(a_ends, b_ends), np.searchsorted(b_ends, a_ends)])
    last = np.arange(n)[ends[farthest[:n]] == b_ends]
    farthest[last] = last
    while not np.array_equal(further := farthest[farthest], farthest):
        farthest = further
    number = np.searchsorted(last, farthest)
    return number[n:], number[:n]


def _starts(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)])


def _spread(owner_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each owner as many rows as it has items: the owner, and the item's number within it."""
    owner = np.repeat(np.arange(len(owner_counts)), owner_counts)
    return owner, np.arange(len(owner)) - _starts(owner_counts)[owner]


def encoded(words: list[str], where: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A ids and B ids of all words, each after a space, and which words both spell out. Others have no ids."""
    bpe, (model, _), (a_side, b_side) = byte_bpe(where), piece_bpe(where), vocabularies(where)
    a_ids, b_ids, spelt = [], [], np.ones(len(words), bool)

    def encode(line: range) -> None:
        text = f" {' '.join(words[line.start:line.stop])}"
        a, b = bpe.encode(text), model.encode(text[1:])
        if b"".join([a_side.token[i] for i in a]) == text.encode() == b"".join([b_side.token[i] for i in b]):
            a_ids.append(a)
            b_ids.append(b)
        elif len(line) == 1:
            spelt[line.start] = False
        else:
            for i in line:
                encode(range(i, i + 1))

    # White space at a word's end, as a text's last word can have it, would run on into the next word.
    alone = [SPACE_MARK in word or word.strip() != word for word in words]
    start = 0
    for single, same in groupby(alone):
        end = start + len(list(same))
        for at in range(start, end, 1 if single else LINE):
            encode(range(at, min(at + (1 if single else LINE), end)))
        start = end
    return *(np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a_ids, b_ids)), spelt


class Aligned(NamedTuple):
    """What every word of a list adds to a text: counts, the text of its groups, and pairs of linked ids."""

    spelt: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: list[bytes]  # such as b"11,12|7;13|8,9;"
    pairs: np.ndarray  # how many different pairs each word has in its groups
    pair: np.ndarray  # their ids, the A id in the upper half
    links: np.ndarray  # how many links each stands for


@lru_cache(maxsize=2)
def _cells(size: int) -> dict[bytes, np.ndarray]:
    """Each id as text with a separator after it, filled up with zero bytes."""
    return {mark: np.array([b"%d%s" % (i, mark) for i in range(size)], "S6") for mark in (b",", b"|", b";")}


def align(words: list[str], where: str) -> Aligned:
    a_ids, b_ids, spelt = encoded(words, where)
    a_side, b_side = vocabularies(where)
    a_ends, b_ends = np.cumsum(a_side.length[a_ids]), np.cumsum(b_side.length[b_ids])
    a_group, b_group = groups(a_ends, b_ends)
    a_in, b_in = np.bincount(a_group), np.bincount(b_group)
    word_ends = np.cumsum([(len(word.encode()) + 1) * ok for word, ok in zip(words, spelt.tolist(), strict=True)])
    # The first word that ends where a group does; words without ids end nowhere of their own.
    group_word = np.searchsorted(word_ends, a_ends[np.cumsum(a_in) - 1])
    per_word = [np.bincount(group_word, n, len(words)).astype(np.int64) for n in (a_in, b_in, np.ones(len(a_in)))]

    # A group's text is its A ids and then its B ids.
    a_start, b_start = _starts(a_in), _starts(b_in)
    cells = np.empty(len(a_ids) + len(b_ids), "S6")
    a_at, b_at = np.arange(len(a_ids)) + b_start[a_group], np.arange(len(b_ids)) + a_start[b_group + 1]
    text = _cells(max(len(a_side.length), len(b_side.length)))
    cells[a_at], cells[b_at] = text[b","][a_ids], text[b","][b_ids]
    a_last, b_last = a_start[1:] - 1, b_start[1:] - 1
    cells[a_at[a_last]], cells[b_at[b_last]] = text[b"|"][a_ids[a_last]], text[b";"][b_ids[b_last]]
    written = cells.tobytes().replace(b"\0", b"")
    ends = _starts(np.char.str_len(cells))[_starts(per_word[0] + per_word[1])].tolist()

    # Pairs of different ids: a long run of one character has few, however many links it has.
    (a_key, a_times), (b_key, b_times) = (np.unique(group << 16 | ids, return_counts=True)
                                          for group, ids in ((a_group, a_ids), (b_group, b_ids)))
    b_kinds = np.bincount(b_key >> 16)
    a_at, item = _spread(b_kinds[a_key >> 16])
    b_at = _starts(b_kinds)[a_key[a_at] >> 16] + item
    return Aligned(spelt, *per_word, [written[i:j] for i, j in pairwise(ends)],
                   np.bincount(group_word[a_key[a_at] >> 16], minlength=len(words)),
                   (a_key[a_at] & 0xFFFF) << 16 | b_key[b_at] & 0xFFFF, a_times[a_at] * b_times[b_at])


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, each with the sum of its counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def align_part(texts: list[str], where: str) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """One row per text, and the different pairs of the part with the texts that have each.

    A text's ``pairs`` are places in the part's list of pairs, and ``links`` how often it links each.
    """
    number: dict[str, int] = {}
    split = [[number.setdefault(word, len(number)) for word in BETWEEN_WORDS.split(text)] if text else [] for text in texts]
    rows = {c: np.zeros(len(texts), np.int64) for c in ("n_a", "n_b", "n_groups", "n_links")}
    frame = pd.DataFrame(rows | {"groups_sha256": "", "pairs": b"", "links": b""})
    if not number:
        return frame, np.empty(0, np.int64), np.empty(0, np.int64)
    words = align(list(number), where)
    whole = np.array([bool(text) and bool(words.spelt[text].all()) for text in split])
    split = [text if ok else [] for text, ok in zip(split, whole.tolist(), strict=True)]
    starts = _starts([len(text) for text in split])
    flat = np.fromiter(chain.from_iterable(split), np.int64, starts[-1])
    for column, counts in (("n_a", words.n_a), ("n_b", words.n_b), ("n_groups", words.n_groups)):
        frame[column] = np.diff(_starts(counts[flat])[starts])
    frame["groups_sha256"] = [hashlib.sha256(b"".join([words.groups[w] for w in text])[:-1]).hexdigest() if text else ""
                              for text in split]

    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    used, times = np.unique(owner * len(number) + flat, return_counts=True)
    at, item = _spread(words.pairs[used % len(number)])
    place = _starts(words.pairs)[used[at] % len(number)] + item
    pairs, pair_of = np.unique(words.pair, return_inverse=True)
    keys, links = _summed(used[at] // len(number) * len(pairs) + pair_of[place], times[at] * words.links[place])
    text, pair = np.divmod(keys, len(pairs))
    ends = np.searchsorted(text, np.arange(len(texts) + 1)).tolist()
    frame["n_links"] = np.diff(_starts(links)[ends])
    frame["pairs"] = [pair[i:j].astype("<i4").tobytes() for i, j in pairwise(ends)]
    frame["links"] = [links[i:j].astype("<i8").tobytes() for i, j in pairwise(ends)]
    return frame, pairs, np.bincount(pair, minlength=len(pairs))


def align_documents(documents: DataFrame, tokenizer_dir: str, part_size: int = 3_000_000) -> DataFrame:
    """One row per document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    A pair's count is the number of documents that link it. ``n_best`` are the links whose count no
    other B id reaches for their A id, and ``count_sum`` sums the counts of all links.
    ``part_size`` is the number of characters from which on a part is full.
    """
    id_field = T.StructField("doc_id", documents.schema["doc_id"].dataType)
    counts = "n_a long, n_b long, n_groups long, n_links long"
    texts = T.StructType([id_field]).add("part", "long")
    for field in T.DataType.fromDDL(f"{counts}, groups_sha256 string, pairs binary, links binary, "
                                    "part_pairs array<long>, part_documents array<long>"):
        texts = texts.add(field)

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = batch["text"].str.len().cumsum()
            for _, rows in batch.groupby((sizes - 1).clip(lower=0) // part_size):
                frame, pairs, held_by = align_part(rows["text"].tolist(), tokenizer_dir)
                frame.insert(0, "doc_id", rows["doc_id"].to_numpy())
                frame.insert(1, "part", number)
                # The part's pairs stand in its first row.
                for column, values in (("part_pairs", pairs), ("part_documents", held_by)):
                    frame[column] = [values, *[None] * (len(frame) - 1)]
                yield frame
                number += 1

    def finished(key: tuple, rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        count, best = np.zeros(len(known), np.int64), np.zeros(len(known), np.int64)
        count[known["place"]], best[known["place"]] = known["count"], known["best"]
        pairs, links = ([np.frombuffer(x, t) for x in rows[c]] for c, t in (("pairs", "<i4"), ("links", "<i8")))
        for column, values in (("n_best", best), ("count_sum", count)):
            rows[column] = [int(values[p] @ n) for p, n in zip(pairs, links, strict=True)]
        return rows[[f.name for f in result]]

    aligned = stored(documents.select("doc_id", filled("text").alias("text")).mapInPandas(parts, texts), "aligned-parts")
    held = (aligned.where("part_pairs is not null")
            .select("part", F.posexplode(F.arrays_zip("part_pairs", "part_documents")).alias("place", "pair"))
            .select("part", "place", F.col("pair.part_pairs").alias("pair"), F.col("pair.part_documents").alias("n")))
    totals = held.groupBy("pair").agg(F.sum("n").alias("count"))
    # No more B ids than the vocabulary has share an A id.
    most = F.max("count").over(Window.partitionBy(F.shiftright("pair", 16)))
    known = held.select("part", "place", "pair").join(
        totals.select("pair", "count", (F.col("count") == most).cast("long").alias("best")), "pair").drop("pair")
    result = T.StructType([id_field])
    for field in T.DataType.fromDDL(f"{counts}, n_best long, count_sum long, groups_sha256 string"):
        result = result.add(field)
    return (aligned.drop("part_pairs", "part_documents").groupBy("part")
            .cogroup(known.withColumnRenamed("part", "known_part").groupBy("known_part")).applyInPandas(finished, result))
