"""Global row numbering without gathering the rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagwave import session

_PART = "_position_part"
_LOCAL = "_position_local"


# Inputs up to this many rows are numbered by one window in one task.
ONE_TASK_ROWS = 100_000


def global_position(
    df: DataFrame, order: list, name: str = "position", parts: int | None = None, one_task_rows: int = ONE_TASK_ROWS
) -> DataFrame:
    """``df`` with ``name``: the 0-based position of each row in the total ``order``.

    ``df`` is materialised once and counted. Up to ``one_task_rows`` rows, a
    plain window numbers them in one task, whose size is then known to be
    small. Larger inputs are range-partitioned by ``order`` and numbered inside
    their partition; each partition then adds the number of rows in the
    partitions before it, so only per-partition sizes meet in one place.
    ``order`` must be a total order (break ties with a unique column) for
    positions to be deterministic.
    """
    data = session.checkpoint(df)
    if data.count() <= one_task_rows:
        return data.withColumn(name, F.row_number().over(Window.orderBy(*order)) - 1)
    n = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = data.repartitionByRange(n, *order).withColumn(_PART, F.spark_partition_id())
    # Range bounds come from a sample; materialise once so that the numbering
    # and the partition sizes below read the very same partitions.
    local = session.checkpoint(
        ranged.withColumn(_LOCAL, F.row_number().over(Window.partitionBy(_PART).orderBy(*order)) - 1)
    )
    sizes = local.groupBy(_PART).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        _PART,
        F.coalesce(
            F.sum("_size").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), _PART)
        .withColumn(name, F.col("_offset") + F.col(_LOCAL))
        .drop(_PART, _LOCAL, "_offset")
    )
