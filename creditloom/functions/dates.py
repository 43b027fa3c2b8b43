"""Date helpers for TIMESTAMP_NTZ columns, all independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, trunc


def day_of(timestamp_col: str) -> Column:
    return col(timestamp_col).cast("date")


def snapshot_day(snapshots: DataFrame) -> Column:
    """Return the date of ``snapshot_at``, using the ``snapshot_date`` partition column if present.

    Spark cannot push TIMESTAMP_NTZ filters down to Parquet, but it can prune partitions.
    """
    return day_of(
        "snapshot_date" if "snapshot_date" in snapshots.columns else "snapshot_at"
    )


def month_of(timestamp_col: str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(day_of(timestamp_col), "month")


def days_between(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    if end < start:
        raise ValueError(f"the period from {start} to {end} ends before it starts")
    return [start + timedelta(days) for days in range((end - start).days + 1)]
