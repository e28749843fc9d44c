"""Packing token sequences: first-fit decreasing in randomised groups.

A document's tokens, with an end token, are cut into full sequences and a rest.
The pieces are dealt into random groups of about ``group`` pieces, which are
packed independently: each piece goes, longest first, into the first sequence
with room, found by a tournament tree of the free room in O(log n). The emptiest
sequences are then taken apart to fill the gaps of the others, and what is left
of a group ends in sequences of power-of-two lengths, which need no padding.

A null text is an empty one and consists of the end token. Repeated rows are
packed as often as they occur. The string of a special token stands for that token. The
order of the rows changes nothing. An empty table gives an empty result. A long
document spreads over many groups; memory is bounded by one text and one group.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsegrid.llm.tables import filled, stored
from pulsegrid.llm.tokens import byte_bpe

END = 0
WIDTH = 4  # bytes of a stored token id


class FirstFit:
    """Tournament tree over the free room of numbered bins, all empty at first."""

    def __init__(self, bins: int, room: int) -> None:
        self.leaves = 1 << max(bins - 1, 0).bit_length()
        self.most = [room] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Put an item into the first bin with room for it and return the bin."""
        node = 1
        while node < self.leaves:
            node *= 2
            if self.most[node] < size:
                node += 1
        self.most[node] -= size
        bin_ = node - self.leaves
        while node := node // 2:
            self.most[node] = max(self.most[2 * node], self.most[2 * node + 1])
        return bin_


Part = tuple[int, int, int]  # piece, first token, end


def pack(lengths: list[int], room: int) -> list[list[Part]]:
    """Sequences of parts that hold every piece of the given lengths whole or cut."""
    tree, bins = FirstFit(len(lengths), room), {}
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        bins.setdefault(tree.place(lengths[piece]), []).append((piece, 0, lengths[piece]))
    used = {b: sum(end - start for _, start, end in parts) for b, parts in bins.items()}
    full = [parts for b, parts in bins.items() if used[b] == room]
    # From the fullest to the emptiest; the last ones give, the others take.
    gaps = sorted((b for b in bins if used[b] < room), key=lambda b: (-used[b], b))
    free = sum(room - used[b] for b in gaps)
    while len(gaps) > 1 and free - (room - used[gaps[-1]]) >= used[gaps[-1]]:
        giver = gaps.pop()
        free -= room
        loose = bins[giver]
        while loose:
            taker = gaps[-1]
            piece, start, end = loose.pop()
            cut = min(end, start + room - used[taker])
            bins[taker].append((piece, start, cut))
            used[taker] += cut - start
            if cut < end:
                loose.append((piece, cut, end))
            if used[taker] == room:
                full.append(bins[gaps.pop()])
    if not gaps:
        return full
    return full + [bins[b] for b in gaps[:-1]] + _by_powers_of_two(bins[gaps[-1]], used[gaps[-1]])


def _by_powers_of_two(parts: list[Part], length: int) -> list[list[Part]]:
    """The parts, ``length`` tokens in all, cut into sequences of power-of-two lengths."""
    sequences, loose = [], parts[::-1]
    for size in (1 << bit for bit in range(length.bit_length() - 1, -1, -1) if length >> bit & 1):
        sequences.append([])
        while size:
            piece, start, end = loose.pop()
            cut = min(end, start + size)
            sequences[-1].append((piece, start, cut))
            size -= cut - start
            if cut < end:
                loose.append((piece, cut, end))
    return sequences


def _piece_fields(documents: DataFrame) -> list[T.StructField]:
    return [T.StructField("doc_id", documents.schema["doc_id"].dataType), T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType()),
            T.StructField("doc_tokens", T.LongType())]


def cut(documents: DataFrame, tokenizer_dir: str, room: int) -> DataFrame:
    """Pieces of at most ``room`` tokens. Those with room to spare carry their ids."""

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = byte_bpe(tokenizer_dir, marks=True).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.array([*encode(text), END], "<u4").tobytes()
                for at in range(0, len(ids), room * WIDTH):
                    part = ids[at:at + room * WIDTH]
                    rows.append((doc_id, at // WIDTH, len(part) // WIDTH, zlib.crc32(part), len(ids) // WIDTH,
                                 part if len(part) < room * WIDTH else None))
            yield pd.DataFrame(rows, columns=[*names, "ids"]).astype({"doc_id": batch["doc_id"].dtype})

    fields = _piece_fields(documents)
    names = [f.name for f in fields]
    return documents.select("doc_id", filled("text").alias("text")).mapInPandas(
        pieces, T.StructType([*fields, T.StructField("ids", T.BinaryType())]))


def pack_documents(documents: DataFrame, tokenizer_dir: str, room: int = 1024, group: int = 2000,
                   seed: int = 7) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset."""
    pieces = stored(cut(documents, tokenizer_dir, room), "token-pieces")
    groups = max(1, -(-pieces.count() // group))

    def packed(key: tuple, batch: pd.DataFrame) -> pd.DataFrame:
        rows = []
        batch = batch.sort_values(["doc_id", "start", "ids_crc32"])
        columns = [batch[c].tolist() for c in names] + [batch["ids"].tolist()]
        for number, parts in enumerate(pack(columns[2], room)):
            offset = 0
            for piece, start, end in parts:
                doc_id, at, length, crc, tokens, ids = (c[piece] for c in columns)
                if end - start < length:
                    crc = zlib.crc32(ids[start * WIDTH:end * WIDTH])
                rows.append((doc_id, at + start, end - start, crc, tokens, (key[0] << 32) + number, offset))
                offset += end - start
        return pd.DataFrame(rows, columns=[*names, "sequence_id", "offset"]).astype({"doc_id": batch["doc_id"].dtype})

    fields = _piece_fields(documents)
    names = [f.name for f in fields]
    dealt = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32", F.lit(seed)), F.lit(groups)).alias("group")
    return pieces.select("*", dealt).groupBy("group").applyInPandas(
        packed, T.StructType([*fields, T.StructField("sequence_id", T.LongType()),
                              T.StructField("offset", T.LongType())]))
