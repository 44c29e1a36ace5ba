"""Sessions, daily closes and the prior-session close each quote is measured against."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeline.operators.series import moving_average
from tapeline.schema import SERIES


def sessions(corrected: DataFrame) -> DataFrame:
    """Distinct trade dates of corrected events, each with its previous and next session.

    One row per trading date: the set is bounded by the calendar (a few hundred
    rows a year), so ordering it in a single partition is cheap, and it is
    small enough to broadcast into joins with tick-sized tables.
    """
    dates = corrected.select("trade_dt").distinct()
    order = Window.orderBy("trade_dt")
    return dates.select(
        "trade_dt",
        F.lag("trade_dt").over(order).alias("prior_dt"),
        F.lead("trade_dt").over(order).alias("next_dt"),
        (F.row_number().over(order) - 1).alias("session_idx"),
        (F.count(F.lit(1)).over(Window.partitionBy()) - 1).alias("last_idx"),
    )


def session_calendar(trading_days: DataFrame) -> DataFrame:
    """Every calendar date with the previous and next open session (weekends and holidays skipped)."""
    open_dt = F.when(F.col("is_open"), F.col("trade_dt"))
    before = Window.orderBy("trade_dt").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("trade_dt").rowsBetween(1, Window.unboundedFollowing)
    return trading_days.select(
        "trade_dt",
        "is_open",
        F.last(open_dt, ignorenulls=True).over(before).alias("prior_open_dt"),
        F.first(open_dt, ignorenulls=True).over(after).alias("next_open_dt"),
    )


def last_trade_order():
    """Order of trades within a series: latest ``event_tm``, then highest sequence."""
    return F.struct("event_tm", "event_seq_nb")


def daily_close(trades: DataFrame) -> DataFrame:
    """Per series and date: last trade's price and time, and the trade count."""
    return trades.groupBy(*SERIES).agg(
        F.max_by("trade_price", last_trade_order()).alias("close_price"),
        F.max("event_tm").alias("close_tm"),
        F.count(F.lit(1)).alias("trades"),
    )


def _to_next_session(closes: DataFrame, days: DataFrame) -> DataFrame:
    # ``days`` has one row per trading date, so broadcasting it is size-bounded.
    return closes.join(F.broadcast(days.select("trade_dt", "next_dt")), "trade_dt").where(
        F.col("next_dt").isNotNull()
    ).select(
        F.col("next_dt").alias("trade_dt"),
        "symbol",
        "exchange",
        F.col("trade_dt").alias("close_dt"),
        "close_price",
    )


def prior_day_close(trades: DataFrame, days: DataFrame, method: str = "last_trade") -> DataFrame:
    """Each series' close, dated to the next session that uses it.

    ``last_trade`` (default) is the price of the series' last trade;
    ``trailing_avg`` is the symbol-wide 30-minute average at that trade.
    """
    if method == "trailing_avg":
        return prior_day_close_trailing_avg(trades, days)
    if method != "last_trade":
        raise ValueError(f"unknown close method: {method}")
    return _to_next_session(daily_close(trades), days)


def prior_day_close_trailing_avg(trades: DataFrame, days: DataFrame) -> DataFrame:
    """Alternative close: the symbol-wide 30-minute average at the series' last trade."""
    averaged = moving_average(trades, ["trade_dt", "symbol"], "trade_price", "last_pr")
    closes = averaged.groupBy(*SERIES).agg(F.max_by("last_pr", last_trade_order()).alias("close_price"))
    return _to_next_session(closes, days)


def last_known_close(trades: DataFrame, days: DataFrame) -> DataFrame:
    """For each session and series with an earlier trade: the most recent earlier close.

    A close on session ``k`` serves the sessions after it up to and including
    the series' next trading session. Those sessions are generated as a range
    of session indexes and matched to dates with an equi-join, so the output
    is produced row by row with no range join.
    """
    idx = days.select("trade_dt", "session_idx", "last_idx")
    closes = daily_close(trades).join(F.broadcast(idx), "trade_dt")
    per_series = Window.partitionBy("symbol", "exchange").orderBy("session_idx")
    spans = closes.select(
        "symbol",
        "exchange",
        F.col("trade_dt").alias("close_dt"),
        "close_price",
        F.col("session_idx").alias("close_idx"),
        F.coalesce(F.lead("session_idx").over(per_series), F.col("last_idx")).alias("until_idx"),
    ).where(F.col("until_idx") > F.col("close_idx"))
    served = spans.select(
        "*", F.explode(F.sequence(F.col("close_idx") + 1, F.col("until_idx"))).alias("session_idx")
    )
    return served.join(F.broadcast(idx.drop("last_idx")), "session_idx").select(
        "trade_dt",
        "symbol",
        "exchange",
        "close_dt",
        "close_price",
        (F.col("session_idx") - F.col("close_idx") - 1).cast("int").alias("gap_sessions"),
    )
