"""Public tokenizers, loaded once per Python worker from a folder of their files."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BYTE_BPE = "byte_bpe_50k"
PIECE_BPE = "piece_bpe_32k"

# How the byte-level vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters on whose class all Unicode versions agree: ASCII, Latin letters and
# common punctuation.
_SETTLED = re.compile(r"[\t\n\r\x20-\x7E\xA1-ɏ‐-‧‰-⁞€]*")


def folder(path: str | None = None) -> str:
    """The tokenizers' folder; by default the one that TOKENIZER_DIR names."""
    return path or os.environ["TOKENIZER_DIR"]


class ByteBpe:
    """Token ids of the byte-level vocabulary of 50,257 tokens.

    ``tokenizers`` defines the ids. ``tiktoken`` gives the same ids from the same
    vocabulary several times faster and takes the texts whose characters both
    libraries are sure to classify alike.

    ``marks`` says whether the string of a special token, such as ``<|endoftext|>``, stands for
    that token in a text; otherwise it is ordinary text.
    """

    def __init__(self, where: str, marks: bool) -> None:
        self.exact = Tokenizer.from_file(str(Path(where, f"{BYTE_BPE}.json")))
        self.exact.encode_special_tokens = not marks
        self.marks = [token.content for token in self.exact.get_added_tokens_decoder().values()] if marks else []
        with open(Path(where, f"{BYTE_BPE}.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.fast = tiktoken.Encoding(BYTE_BPE, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if _SETTLED.fullmatch(text) and not any(mark in text for mark in self.marks):
            return self.fast.encode_ordinary(text)
        return self.exact.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=2)
def byte_bpe(where: str, marks: bool = False) -> ByteBpe:
    return ByteBpe(where, marks)


@lru_cache(maxsize=2)
def piece_bpe(where: str) -> tuple[sentencepiece.SentencePieceProcessor, np.ndarray]:
    """The piece vocabulary with byte fallback, and which of its ids are bytes."""
    model = sentencepiece.SentencePieceProcessor(model_file=str(Path(where, f"{PIECE_BPE}.model")))
    return model, np.array([model.is_byte(i) for i in range(model.get_piece_size())])


def count_tokens(text: Column, where: str) -> Column:
    """Number of byte-level tokens of a text that isn't null."""

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = byte_bpe(where).encode
        for texts in batches:
            yield pd.Series([len(encode(t)) for t in texts], dtype="int64")

    return counted(text)
