"""Global positions in a sort order without a single-partition window.

A window with no PARTITION BY moves every row into one task. `positions`
instead range-partitions the rows on the sort keys, numbers rows inside each
partition, and adds the row counts of all earlier partitions, which come from
a table with one row per partition. The range-partitioned rows are
checkpointed to the session's shared folder first, so the numbering and the
partition counts are read from the same materialised rows even when a task
is retried or an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.session import shared_dir

ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def positions(df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add `name`, the 0-based position of each row in the total order `order`.

    `order` must end in a unique key so the order is total; positions are then
    dense, repeatable and independent of the input's partitioning.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    offsets = (
        ranged.groupBy("_part")
        .agg(F.count("*").alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_part", "_offset")
    )
    local = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), ROW_BITS)
    # One row per partition: a bounded broadcast.
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local).cast("bigint"))
        .drop("_part", "_row", "_offset")
    )
