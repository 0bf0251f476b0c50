"""Byte-level BPE: texts to token ids and back, with the tiktoken library."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tablewright.llm.words import chunks

#: The split pattern that the rank files were made with.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer texts are encoded in pieces.
PIECE_CHARS = 1 << 16
#: No match of the pattern holds white space behind another character, and none looks back.
_SAFE = re.compile(r"(?<=\S)(?=[ \n])")


def encode(docs: DataFrame, ranks_file: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` and ``tokens``: the ids of the whole text as little-endian unsigned 32-bit integers.

    ``ranks_file`` is a local file of the calling process; its content travels with
    the job. Special tokens are ordinary text. A null or empty text has no tokens.
    Existing columns of these names are replaced; all others and all rows stay.
    """
    ranks = Path(ranks_file).read_bytes()

    def added(batch: pa.RecordBatch) -> list[pa.Array]:
        codec = _codec(ranks)
        ids = [np.array([i for piece in pieces(t or "") for i in codec.encode_ordinary(piece)], "<u4") for t in batch.column(text).to_pylist()]
        return [pa.array([len(i) for i in ids], pa.int64()), pa.array([i.tobytes() for i in ids], pa.binary())]

    return _with_columns(docs, text, {"n_tokens": T.LongType(), "tokens": T.BinaryType()}, added)


def decode(docs: DataFrame, ranks_file: str, tokens: str = "tokens") -> DataFrame:
    """Add ``decoded``: the raw bytes that the ids in ``tokens`` stand for; null ids give no bytes."""
    ranks = Path(ranks_file).read_bytes()

    def added(batch: pa.RecordBatch) -> list[pa.Array]:
        codec = _codec(ranks)
        return [pa.array([codec.decode_bytes(np.frombuffer(t or b"", "<u4").tolist()) for t in batch.column(tokens).to_pylist()], pa.binary())]

    return _with_columns(docs, tokens, {"decoded": T.BinaryType()}, added)


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a text into pieces of about ``size`` characters where a match of SPLIT always ends."""
    at = 0
    while len(text) - at > size and (cut := _SAFE.search(text, at + size)):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


@lru_cache(maxsize=2)
def _codec(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


def _with_columns(docs: DataFrame, column: str, types: dict[str, T.DataType], added) -> DataFrame:
    docs = docs.drop(*types)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, column, 16 << 20):
            yield pa.record_batch([*batch.columns, *added(batch)], names=[*batch.schema.names, *types])

    return docs.mapInArrow(extend, T.StructType(docs.schema.fields + [T.StructField(n, t) for n, t in types.items()]))
