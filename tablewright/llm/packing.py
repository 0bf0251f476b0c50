"""Compact exchange of many small facts between tasks.

A shuffle row per word window would cost several times the input on disk. Here a
task packs the facts of a chunk that go to the same partition into one row of
binary columns, and the receiving task unpacks its rows into arrays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

LOW_BITS = 48
_LOW = np.uint64((1 << LOW_BITS) - 1)


def partition_count(df: DataFrame) -> int:
    """How many partitions packed rows are dealt to: the session's shuffle partitions."""
    return min(1 << 16, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def partition_of(hashes: np.ndarray, partitions: int) -> np.ndarray:
    """The partition of each 64-bit hash, by its highest 16 bits."""
    return (((hashes >> np.uint64(LOW_BITS)) * np.uint64(partitions)) >> np.uint64(16)).astype(np.uint16)


def narrow(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of each 64-bit value."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]).tobytes()


def widen(data: bytes, width: int) -> np.ndarray:
    """The values that ``narrow`` packed."""
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return out.view("<u8").ravel()


def binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose row i holds the bytes of ``values[bounds[i]:bounds[i + 1]]``."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """Where runs of equal neighbours begin in ``keys``, and its length last."""
    if not len(keys):
        return np.zeros(1, np.int64)
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
