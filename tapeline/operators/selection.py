"""Projections and filters of landed or corrected events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.schema import KEY, QUOTE_VALUES


def project_trades(events: DataFrame) -> DataFrame:
    """Event key and trade price."""
    return events.select(*KEY, "trade_price")


def project_quotes(events: DataFrame) -> DataFrame:
    """Event key with bid and ask (price and size)."""
    return events.select(*KEY, *QUOTE_VALUES)


def filter_trade_date(df: DataFrame, day) -> DataFrame:
    """Rows of one processing date; on a date-partitioned store only that folder is read."""
    return df.where(F.col("trade_dt") == F.lit(day))


def filter_prior_day(df: DataFrame, day, calendar: DataFrame) -> DataFrame:
    """Rows of the session before ``day``: the latest ``calendar`` date below it.

    ``calendar`` has one row per session date. The prior date is looked up
    first, so that it filters the scan like any other date.
    """
    prior = calendar.where(F.col("trade_dt") < F.lit(day)).agg(F.max("trade_dt")).first()[0]
    return filter_trade_date(df, prior)


def filter_quotes(timeline: DataFrame) -> DataFrame:
    """Quote rows of corrected events, or of a timeline once trade values have been carried onto them."""
    return timeline.where(F.col("rec_type") == "Q")


def is_open_session(ts: Column, open_tm: Column, close_tm: Column) -> Column:
    """Whether a time lies within a session's open and close (both inclusive)."""
    return (ts >= open_tm) & (ts <= close_tm)
