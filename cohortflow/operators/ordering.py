"""Global order without a single task: dense numbering and running sums.

A window with an ORDER BY and no PARTITION BY runs in one task, which does
not scale with the data. These operators range-partition the rows instead,
compute positions or running sums inside each range, checkpoint that result
so the range boundaries stay fixed, and add per-range offsets. The offsets
table has one row per range, so broadcasting it is bounded by the number of
partitions, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.session import checkpoint_dir

_PART = "_range_part"


def _ranges(df: DataFrame, order: list[Column], num_partitions: int | None) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    # Without an explicit count, adaptive execution may merge neighbouring
    # small ranges, which keeps them ordered and avoids near-empty tasks.
    ranged = (df.repartitionByRange(num_partitions, *order) if num_partitions
              else df.repartitionByRange(*order))
    ranged = ranged.sortWithinPartitions(*order).withColumn(_PART, F.spark_partition_id())
    # Range bounds come from sampling; the checkpoint pins the assignment of
    # rows to ranges so the offsets below always match the rows they offset.
    return ranged.checkpoint(eager=True)


def dense_index(df: DataFrame, order_col: str, index_col: str = "index",
                num_partitions: int | None = None) -> DataFrame:
    """Number rows 0, 1, 2, ... in ascending order of a unique column.

    Strings order by binary (code point) value. The position inside a range
    comes from ``monotonically_increasing_id`` after the in-range sort, which
    counts consecutively within a partition.
    """
    ranged = _ranges(df, [F.col(order_col).asc()], num_partitions)
    mid = F.monotonically_increasing_id()
    local = ranged.withColumn("_pos", mid.bitwiseAND(F.lit((1 << 33) - 1)))
    counts = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        _PART,
        F.coalesce(F.sum("_n").over(
            Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    out = local.join(F.broadcast(offsets), _PART)
    numbered = out.select(
        *[c for c in df.columns],
        (F.col("_off") + F.col("_pos")).cast("int").alias(index_col),
    )
    # Store the numbering itself: later joins and counts read it directly.
    return numbered.checkpoint(eager=True)


def running_sums(df: DataFrame, order_col: str, value_cols: list[str], descending: bool = False,
                 inclusive: bool = True, num_partitions: int | None = None) -> DataFrame:
    """Add ``cum_<c>`` running sums of ``value_cols`` in the order of ``order_col``.

    ``order_col`` must be unique. With ``inclusive=False`` each running sum
    covers only the rows strictly before the current one.
    """
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    ranged = _ranges(df, [order], num_partitions)
    upto = Window.currentRow if inclusive else -1
    w = Window.partitionBy(_PART).orderBy(order).rowsBetween(Window.unboundedPreceding, upto)
    local = ranged.select(
        "*", *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"_loc_{c}") for c in value_cols])
    totals = ranged.groupBy(_PART).agg(*[F.sum(c).alias(f"_tot_{c}") for c in value_cols])
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _PART, *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}")
                 for c in value_cols])
    out = local.join(F.broadcast(offsets), _PART)
    return out.select(
        *df.columns,
        *[(F.col(f"_off_{c}") + F.col(f"_loc_{c}")).alias(f"cum_{c}") for c in value_cols],
    )


def checked_broadcast(df: DataFrame, max_rows: int,
                      already_stored: bool = False) -> tuple[DataFrame, bool]:
    """Broadcast a lookup table only when it is proven small.

    The table is checkpointed (so counting it and joining it read the same
    stored rows; skipped when ``already_stored``), counted, and marked for
    broadcast only when it holds at most ``max_rows`` rows. Larger tables are
    returned unmarked, for an ordinary shuffle join that adaptive execution
    can still split when keys are skewed.
    """
    checkpoint_dir(df.sparkSession)
    stored = df if already_stored else df.checkpoint(eager=True)
    small = stored.count() <= max_rows
    return (F.broadcast(stored) if small else stored), small
