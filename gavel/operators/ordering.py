"""Order-dependent running values, split so that hot keys do not land in one task.

A running maximum over one item's bids in time order is a window function
partitioned by the item. Spark sorts each window partition inside one task,
and adaptive execution does not split window partitions, so an auction that
draws a large share of all bids would be processed by a single core.

``max_before`` instead cuts each key's rows into fixed time buckets:

1. per (key, bucket), the maximum of the value (a partial aggregate);
2. per key, the running maximum over *earlier buckets* (a window over the
   small bucket table, one row per active bucket);
3. per (key, bucket), the running maximum within the bucket (a window whose
   partitions are at most one bucket of one key).

The result is the greater of the two. The rows are hash-partitioned by
(key, bucket), so a hot key spreads over as many tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.time import MICROS_PER_HOUR

BUCKET = "_bucket"


def with_time_bucket(df: DataFrame, time_col: str, bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Add the time bucket column used by ``max_before``."""
    return df.withColumn(BUCKET, F.floor(F.unix_micros(F.col(time_col)) / F.lit(bucket_micros)))


def spread_by_bucket(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition rows by (key, bucket) so one key's rows spread over tasks."""
    return df.repartition(key, BUCKET)


def max_before(
    df: DataFrame, key: str, order: Sequence[str], value, out: str, bucket_source: DataFrame | None = None
) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over the rows of the same ``key``
    that come strictly before each row in ``order``.

    ``df`` must carry the bucket column of ``with_time_bucket``, computed from
    the first ``order`` column, so that bucket order agrees with row order.
    Nulls of ``value`` are ignored; a row with no earlier non-null value gets
    null. ``value`` may be any orderable expression, structs included.

    ``bucket_source``, when given, is the same rows in an earlier form (it must
    carry the bucket column and what ``value`` reads, and rows may repeat). The
    small per-bucket table is then aggregated from it. Rows that were not yet
    spread are aggregated before their own shuffle; spread rows are shuffled
    once for both uses if these need the same columns.
    """
    value_col = value if not isinstance(value, str) else F.col(value)
    within = Window.partitionBy(key, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # The in-bucket window runs first: its output is already sorted by
    # (key, bucket, ...), so the join below needs no second sort of the rows.
    ranked = df.withColumn("_value", value_col).withColumn("_in_bucket", F.max("_value").over(within))
    source = ranked if bucket_source is None else bucket_source.withColumn("_value", value_col)
    per_bucket = source.groupBy(key, BUCKET).agg(F.max("_value").alias("_bucket_max"))
    earlier_buckets = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(
        key, BUCKET, F.max("_bucket_max").over(earlier_buckets).alias("_carried")
    )
    return (
        ranked.join(carried, [key, BUCKET], "inner")
        .withColumn(out, F.greatest(F.col("_carried"), F.col("_in_bucket")))
        .drop("_value", "_carried", "_in_bucket")
    )


def number_rows(df: DataFrame, key: str, order: Sequence[str], out: str, bucket_micros: int) -> DataFrame:
    """Add ``out``: the place of each row among those of its ``key``, from 1, in
    ``order``, whose first column is a time. Rows are numbered within their time
    bucket, behind the count of all earlier buckets. ``df`` is read twice."""
    bucketed = with_time_bucket(df, order[0], bucket_micros)
    counts = bucketed.groupBy(key, BUCKET).agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(key, BUCKET, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    placed = bucketed.withColumn("_place", F.row_number().over(Window.partitionBy(key, BUCKET).orderBy(*order)))
    return placed.join(before, [key, BUCKET]).withColumn(out, F.col("_before") + F.col("_place")).drop("_before", "_place", BUCKET)


def session_starts(
    df: DataFrame, key: str, time_col: str, tiebreak: str, gap_micros: int, out: str, bucket_micros: int
) -> DataFrame:
    """Add ``out``: the start time of each row's session within its key, where a
    session breaks wherever a row comes more than ``gap_micros`` after the
    previous row of the key (in (time, tiebreak) order).

    Both the previous time and the latest session opening are running
    maxima, so this inherits ``max_before``'s split of hot keys.
    """
    bucketed = with_time_bucket(df, time_col, bucket_micros)
    spread = spread_by_bucket(bucketed, key)
    order = [time_col, tiebreak]
    prev = max_before(spread, key, order, F.col(time_col), "_prev_at", bucket_source=bucketed)
    gap = F.unix_micros(time_col) - F.unix_micros("_prev_at")
    opens = prev.withColumn("_open_at", F.when(F.col("_prev_at").isNull() | (gap > gap_micros), F.col(time_col)))
    started = max_before(opens, key, order, F.col("_open_at"), "_last_open")
    return started.withColumn(out, F.greatest("_open_at", "_last_open")).drop(
        "_prev_at", "_open_at", "_last_open", BUCKET
    )
