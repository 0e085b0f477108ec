"""Per-key sequences without per-key windows.

A window partitioned by a key sends every row of that key to one task, so a
key holding a third of the rows stalls the job. Here rows are cut into chunks
of their (key, order) sequence by a range partitioning, which Spark balances by
sampling and which splits a hot key across many chunks. Windows work inside a
chunk. What a key's other chunks add is worked out from one row per chunk and
key, and only for keys that may go on in another chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from storelytics.functions.ids import with_sequential_ids
from storelytics.session import materialize


def with_position(df: DataFrame, keys: Sequence[str], order: Sequence[str], pos_col: str = "_pos") -> DataFrame:
    """Dense position 1.. in (keys, order) order; keys plus order must be unique."""
    return with_sequential_ids(df, [*keys, *order], pos_col, 0)


def in_chunks(df: DataFrame, keys: Sequence[str], order: Sequence[str], sums: Sequence[str] = ()) -> DataFrame:
    """``df`` cut into even chunks of its (keys, order) sequence, ready for the functions below.

    Adds ``_chunk``, and ``_edge`` for rows whose key may go on in another chunk:
    those of the first and the last key of each chunk. With ``sums``, rows alike in
    keys and order become one that holds the sums of these columns. Such rows lie in
    one chunk, so they aren't moved for it.
    """
    ranged = df.repartitionByRange(*keys, *order).withColumn("_chunk", F.spark_partition_id())
    if sums:
        ranged = ranged.groupBy("_chunk", *keys, *order).agg(*[F.sum(c).alias(c) for c in sums])
    chunked = materialize(ranged)
    key = F.struct(*keys)
    ends = chunked.groupBy("_chunk").agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
    return (
        chunked.join(F.broadcast(ends), "_chunk")  # a row per chunk
        .withColumn("_edge", (key == F.col("_first")) | (key == F.col("_last")))
        .drop("_first", "_last")
    )


def with_previous(
    chunks: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str], prefix: str = "prev_"
) -> DataFrame:
    """Add ``prefix + v`` for each of ``values``: the value on the preceding row
    of the same key in ``order``; null on a key's first row."""
    return _with_neighbour(chunks, keys, order, values, prefix, F.lag, F.max_by)


def with_next(
    chunks: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str], prefix: str = "next_"
) -> DataFrame:
    """Like ``with_previous``, with the values of the following row; null on a key's last row."""
    return _with_neighbour(chunks, keys, order, values, prefix, F.lead, F.min_by)


def _with_neighbour(
    chunks: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str], prefix: str,
    neighbour: Callable[..., Column], nearest: Callable[..., Column],
) -> DataFrame:
    row = F.struct(*values)
    in_chunk = Window.partitionBy("_chunk", *keys).orderBy(*order)
    # A key's row in another chunk that is the nearest to this chunk.
    ends = _edge_groups(chunks, keys).agg(nearest(row, F.struct(*order)).alias("_end"))
    carried = ends.withColumn("_carried", neighbour("_end").over(Window.partitionBy("_key").orderBy("_chunk"))).drop("_end")
    found = _with_carried(chunks.withColumn("_own", neighbour(row).over(in_chunk)), keys, carried)
    near = F.coalesce("_own", "_carried")
    return found.select(*chunks.columns, *[near[v].alias(prefix + v) for v in values])


def running(
    chunks: DataFrame, keys: Sequence[str], order: Sequence[str], values: dict[str, Column], total: Callable[[Column], Column]
) -> DataFrame:
    """Add, per name in ``values``, the ``total`` of its value over all earlier rows of the same key; null on its first.

    ``total`` is ``F.sum`` or ``F.max``. Chunks are worked on apart, and each gets what
    the key's earlier chunks came to, so a key's rows are never gathered in one task.
    ``chunks`` are read twice.
    """
    earlier = (Window.unboundedPreceding, -1)
    in_chunk = Window.partitionBy("_chunk", *keys).orderBy(*order).rowsBetween(*earlier)
    before = Window.partitionBy("_key").orderBy("_chunk").rowsBetween(*earlier)
    totals = _edge_groups(chunks, keys).agg(*[total(value).alias(name) for name, value in values.items()])
    carried = totals.select("_chunk", "_key", F.struct(*[total(F.col(name)).over(before).alias(name) for name in values]).alias("_carried"))
    own = F.struct(*[total(value).over(in_chunk).alias(name) for name, value in values.items()])
    found = _with_carried(chunks.withColumn("_own", own), keys, carried)

    def both(name: str) -> Column:
        here, elsewhere = F.col(f"_own.{name}"), F.col(f"_carried.{name}")
        return F.greatest(here, elsewhere) if total is F.max else F.coalesce(here + elsewhere, here, elsewhere)

    return found.select(*chunks.columns, *[both(name).alias(name) for name in values])


def _edge_groups(chunks: DataFrame, keys: Sequence[str]) -> GroupedData:
    """The rows of keys that may go on in another chunk, by ``_chunk`` and ``_key``: at most two groups a chunk."""
    return chunks.where("_edge").groupBy("_chunk", F.struct(*keys).alias("_key"))


def _with_carried(rows: DataFrame, keys: Sequence[str], carried: DataFrame) -> DataFrame:
    """``rows`` with ``_carried`` of their chunk and key. Inside a struct, null keys are equal."""
    return rows.withColumn("_key", F.struct(*keys)).join(F.broadcast(carried), ["_chunk", "_key"], "left")
