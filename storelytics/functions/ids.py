"""Dense, ordered id assignment without a single-partition window.

New rows get ids ``start + 1, start + 2, ...`` in a given total order. The rows
are range-partitioned on the order (Spark samples the boundaries), sorted
within each partition and tagged with ``monotonically_increasing_id``, whose
upper bits are the partition index and lower bits the position in the
partition. Per-partition counts -- one row per partition -- give each
partition's offset. The tagged rows are checkpointed so that the counts and
the numbering read the same materialised partitions even if tasks rerun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelytics.session import materialize

_POSITION_BITS = 33


def with_sequential_ids(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    id_col: str,
    start: int,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering rows from ``start + 1`` in ``order_cols`` order.

    ``order_cols`` must order the rows totally (no ties), so a rerun assigns
    the same ids.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    in_order = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    return _numbered(materialize(_tagged(in_order)), id_col, start)


def number_rows(df: DataFrame, id_col: str, start: int) -> DataFrame:
    """Add ``id_col`` numbering rows from ``start + 1`` in the order they lie in.

    Nothing is moved. ``df`` must be made of materialised rows by selecting and
    filtering alone, so that every read finds the same rows in the same partitions.
    """
    return _numbered(_tagged(df), id_col, start)


def _tagged(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("_seq_mid", F.monotonically_increasing_id())
        .withColumn("_seq_part", F.shiftright("_seq_mid", _POSITION_BITS))
        .withColumn("_seq_pos", F.col("_seq_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)))
    )


def _numbered(tagged: DataFrame, id_col: str, start: int) -> DataFrame:
    # One row per partition: a bounded table, so a global window and a
    # broadcast are safe here.
    offsets = (
        tagged.groupBy("_seq_part")
        .agg(F.count(F.lit(1)).alias("_seq_n"))
        .withColumn(
            "_seq_off",
            F.coalesce(
                F.sum("_seq_n").over(
                    Window.orderBy("_seq_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_seq_part", "_seq_off")
    )
    return (
        tagged.join(F.broadcast(offsets), "_seq_part")
        .withColumn(id_col, F.lit(start) + F.col("_seq_off") + F.col("_seq_pos") + F.lit(1))
        .drop("_seq_mid", "_seq_part", "_seq_pos", "_seq_off")
    )


def max_id(df: DataFrame, col: str) -> int:
    """The largest id in ``df`` (0 when empty); a scalar action."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0
