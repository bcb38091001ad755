"""Carrying a table's own columns past an operator's, whatever their names."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows without an id come after all others wherever order matters.
LAST_ID = 2**63 - 1


def row_order(doc_id: str = "doc_id") -> Column:
    """The id that decides which of several documents comes first."""
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST_ID))


def identified(docs: DataFrame) -> DataFrame:
    """The text of ``docs``, what tells its rows apart, and the rest as a struct ``doc``.

    Rows with an equal id and an equal text are interchangeable, so results may
    be joined back on ``doc_order`` and ``text_key`` even where ids repeat.
    """
    return docs.select(
        F.struct(*(F.col(f"`{name}`") for name in docs.columns if name.lower() != "text")).alias("doc"),
        "text",
        row_order().alias("doc_order"),
        F.hash("text").alias("text_key"),
    )


def id_masks(ids: DataFrame) -> DataFrame:
    """The distinct values of the only column of ``ids``, one bit each: ``block`` and ``mask``.

    A row covers 64 neighbouring ids, so a set of ids stays small enough to be sent to
    the texts long after a list of it would need the texts to be shuffled.
    """
    ids = ids.toDF("id").where("id is not null")
    bit = F.expr("shiftleft(1L, cast(id & 63 as int))")
    return ids.groupBy(F.shiftright("id", 6).alias("block")).agg(F.bit_or(bit).alias("mask"))


def flagged(rows: DataFrame, masks: DataFrame, id_name: str, flag: str) -> DataFrame:
    """``rows`` with a boolean column ``flag``: whether ``masks`` hold their id."""
    found = rows.join(masks, F.shiftright(id_name, 6) == F.col("block"), "left")
    bit = F.getbit("mask", F.col(id_name).bitwiseAND(63).cast("int"))
    return found.withColumn(flag, F.coalesce(bit == 1, F.lit(False))).drop("block", "mask")


def carrying(rows: DataFrame, added: str) -> T.StructType:
    """The schema of the struct ``doc`` of ``rows`` followed by ``text`` and ``added`` columns."""
    return T.StructType([rows.schema["doc"], T.StructField("text", T.StringType()), *T.StructType.fromDDL(added)])


def unwrapped(result: DataFrame, names: list[str]) -> DataFrame:
    """Unpacks ``doc`` into the columns ``names``.

    The other columns of ``result`` replace those of the same name or follow them.
    """
    added = {name.lower(): name for name in result.columns if name != "doc"}
    columns = []
    for name in names:
        new = added.pop(name.lower(), None)
        columns.append(F.col(new) if new else F.col("doc").getField(name).alias(name))
    return result.select(*columns, *added.values())


def text_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A text column from the joined bytes of its rows."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_utf8(), len(sizes), buffers).cast(pa.utf8())
