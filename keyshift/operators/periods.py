"""Periods of days that belong to groups, such as the contracts of each employee."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The last day of a period that never ends, as a day number after all dates.
NEVER = 2**31 - 1


def count_overlaps(periods: DataFrame, group: str, start: str, end: str, out_col: str = "overlaps") -> DataFrame:
    """Add how many other periods of its group each period shares at least one day with.

    Both days belong to the period; one without an end never ends, and one that
    ends before it starts, or has no start, covers no day and shares none.  A
    NULL group is no group.

    Of a group's periods, those that start by a period's last day, less those that
    end before its first, are the ones it overlaps and itself.  So running counts
    of starts and ends per day answer every period, and no two periods are ever
    joined.  The counts are summed per day first: a group that holds a third of all
    periods is as many rows as it has days.
    """
    first, last = F.unix_date(F.col(start)), F.coalesce(F.unix_date(F.col(end)), F.lit(NEVER))
    covers = F.coalesce(F.col(group).isNotNull() & (first <= last), F.lit(False))
    days = (
        periods.filter(covers)
        .select(F.col(group).alias("_group"), F.explode(F.array(
            F.struct(first.alias("day"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
            F.struct(last.alias("day"), F.lit(0).alias("starts"), F.lit(1).alias("ends")),
        )).alias("_event"))
        .groupBy("_group", F.col("_event.day").alias("_day"))
        .agg(F.sum("_event.starts").alias("_starts"), F.sum("_event.ends").alias("_ends"))
    )
    so_far = Window.partitionBy("_group").orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = days.select(
        "_group", "_day", F.sum("_starts").over(so_far).alias("_started"),
        (F.sum("_ends").over(so_far) - F.col("_ends")).alias("_over"),
    )
    by_end = running.select(F.col("_group").alias("_g1"), F.col("_day").alias("_d1"), "_started")
    by_start = running.select(F.col("_group").alias("_g2"), F.col("_day").alias("_d2"), "_over")
    return (
        periods.join(by_end, covers & (F.col(group) == F.col("_g1")) & (last == F.col("_d1")), "left")
        .join(by_start, covers & (F.col(group) == F.col("_g2")) & (first == F.col("_d2")), "left")
        .select(*[periods[c] for c in periods.columns],
                F.coalesce(F.col("_started") - F.col("_over") - 1, F.lit(0)).cast("long").alias(out_col))
    )
