"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import scratch_path


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored in the shared run folder and read back.

    Later steps then neither repeat the work behind it nor depend on one
    executor's disk, and the planner knows the table's size when it chooses
    between broadcasting and shuffling it."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without_ids(docs: DataFrame, ids: DataFrame, id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose ``id`` is not in the one column of ``ids``; rows with
    a null id stay."""
    gone = written(ids.select(F.col(ids.columns[0]).alias("_gone")).distinct(), "removed_ids")
    return docs.join(gone, docs[id] == gone["_gone"], "left_anti")


def texts_of(column: pa.Array) -> Iterator[bytes | None]:
    """The UTF-8 bytes of each value of an Arrow string or binary column."""
    binary = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    for value in column if pa.types.is_binary(column.type) else column.cast(binary):
        yield value.as_py()


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, however often ``use`` names it.

    The planner may copy a plain column's expression to each place that names it,
    also into a function that runs for every element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))
