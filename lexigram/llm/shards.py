"""Moving many small keyed values between tasks as a few packed rows.

Line keys, shingles and word windows number in the hundreds per document.  As
rows of their own they would cost more in row headers than in content, so a
task sends all its values for one shard as one row of packed arrays.  A shard
holds every value whose routing hash falls into it; the number of shards
follows the size of the text, so that one shard fits a task at any scale.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text that a task turns into arrays at a time, and text per shard, in bytes.
SLICE_BYTES = 4 << 20
SHARD_BYTES = 12 << 20


def shard_count(docs: DataFrame, text: str = "text", shard_bytes: int = SHARD_BYTES) -> int:
    """The number of shards for the windows, lines or shingles of ``docs``."""
    size = docs.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
    return int(size // shard_bytes) + 1


def packed(shard: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per shard number that occurs, each column's values as packed bytes."""
    order = np.argsort(shard, kind="stable")
    shard = shard[order]
    firsts = np.flatnonzero(np.diff(shard, prepend=-1))
    bounds = np.append(firsts, len(shard))
    arrays = [pa.array(shard[firsts], pa.int32())]
    for values in columns.values():
        values = np.ascontiguousarray(values[order])
        offsets = (bounds * values.itemsize).astype(np.int32)
        arrays.append(pa.Array.from_buffers(pa.binary(), len(firsts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]))
    return pa.RecordBatch.from_arrays(arrays, ["shard", *columns])


def unpacked(table: pa.Table, name: str, dtype: type) -> np.ndarray:
    """All values of a packed column, in row order."""
    parts = [np.frombuffer(value.as_buffer(), dtype) for value in table[name] if value.is_valid]
    return np.concatenate(parts) if parts else np.zeros(0, dtype)


def schema_of(*names: str) -> str:
    """The Spark schema of rows made by ``packed``."""
    return ", ".join(["shard int", *(f"{name} binary" for name in names)])
