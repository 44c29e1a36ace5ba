"""Quote enrichment and per-series market reports over corrected trades and quotes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions.times import slice_start
from tapeline.operators.closes import last_trade_order, prior_day_close
from tapeline.operators.selection import project_quotes
from tapeline.operators.series import DEFAULT_SLICE_MINUTES, asof_fill, forward_fill, moving_average
from tapeline.schema import ENRICHED_COLUMNS, KEY, SERIES
from tapeline.sources.tables import cut_lineage


def trade_moving_avg(trades: DataFrame) -> DataFrame:
    """Every trade with the 30-minute mean price of its series (symbol, exchange, date)."""
    return moving_average(trades, SERIES, "trade_price", "mov_avg_pr").select(
        *SERIES, "event_tm", "event_seq_nb", "trade_price", "mov_avg_pr"
    )


def symbol_moving_avg(trades: DataFrame) -> DataFrame:
    """Every trade with the 30-minute mean price of its symbol across exchanges that day."""
    return moving_average(trades, ["trade_dt", "symbol"], "trade_price", "last_pr").select(
        *SERIES, "event_tm", "event_seq_nb", "trade_price", "last_pr"
    )


def asof_last_trade(quotes: DataFrame, trades: DataFrame) -> DataFrame:
    """Each quote with the latest trade of its series at or before it."""
    matched = asof_fill(
        quotes.select(*KEY, "bid_price", "ask_price"),
        trades.select(*KEY, "trade_price", F.col("event_tm").alias("_tm"), F.col("event_seq_nb").alias("_seq")),
        SERIES,
        ["trade_price", "_tm", "_seq"],
    )
    return matched.select(
        *KEY,
        "bid_price",
        "ask_price",
        F.col("trade_price").alias("last_trade_price"),
        F.col("_tm").alias("last_trade_tm"),
        F.col("_seq").alias("last_trade_seq_nb"),
    )


def price_movement(quotes: DataFrame, closes: DataFrame) -> DataFrame:
    """Quotes with their series' prior close and signed bid/ask movement from it.

    ``closes`` has at most one row per series and date, so the left join never
    repeats a quote. Adaptive execution broadcasts it when its measured size
    allows and splits a hot series otherwise.
    """
    joined = join_prior_close(quotes, closes)
    return joined.select(
        "*",
        (F.col("bid_price") - F.col("close_price")).alias("bid_pr_mv"),
        (F.col("ask_price") - F.col("close_price")).alias("ask_pr_mv"),
    )


def enrich_quotes(
    trades: DataFrame,
    quotes: DataFrame,
    days: DataFrame,
    closes: DataFrame | None = None,
    stage: bool = True,
    slice_minutes: int = DEFAULT_SLICE_MINUTES,
) -> DataFrame:
    """The flagship: one row per quote with the latest trade price, the latest trade's
    30-minute average, and bid and ask movement from the prior session's close.

    ``trades`` and ``quotes`` are corrected; ``days`` the sessions. ``closes``
    may be passed when the trades given cover only part of the history. With
    ``stage``, the trades with their averages are materialised to the shared
    checkpoint folder first (the moving-average table), so the as-of scan and
    its slice summary read them instead of recomputing them. ``slice_minutes``
    bounds how much of a busy series one task sorts.
    """
    averaged = moving_average(
        trades.select(*KEY, "trade_price"), SERIES, "trade_price", "mov_avg_pr", slice_minutes=slice_minutes
    )
    if stage:
        averaged = cut_lineage(averaged)
    if closes is None:
        closes = prior_day_close(trades, days)
    return enrich_from_stages(quotes, averaged, closes, slice_minutes)


def enrich_from_stages(
    quotes: DataFrame, averaged: DataFrame, closes: DataFrame, slice_minutes: int = DEFAULT_SLICE_MINUTES
) -> DataFrame:
    """One row per quote, with trade values from two finished stages alone: ``averaged``
    (trades with ``mov_avg_pr``) and ``closes`` (dated to the session that uses them)."""
    matched = asof_fill(
        project_quotes(quotes), averaged, SERIES, ["trade_price", "mov_avg_pr"], slice_minutes=slice_minutes
    ).withColumnsRenamed({"trade_price": "last_trade_price", "mov_avg_pr": "last_mov_avg_pr"})
    return price_movement(matched, closes).select(ENRICHED_COLUMNS)


def union_timeline(quotes: DataFrame, trades_with_avg: DataFrame) -> DataFrame:
    """Quotes (tagged Q) and averaged trades (tagged T) in one frame, by column name;
    each side's missing columns are null."""
    trades = trades_with_avg.select(
        F.lit("T").alias("rec_type"), *KEY, "trade_price", "mov_avg_pr",
        F.struct("trade_price", "mov_avg_pr").alias("_trade"),
    )
    return trades.unionByName(
        quotes.select(F.lit("Q").alias("rec_type"), *KEY, "bid_price", "ask_price"), allowMissingColumns=True
    )


def join_prior_close(quotes: DataFrame, closes: DataFrame) -> DataFrame:
    """Left join of quotes to their series' prior close; no close gives null."""
    return quotes.join(closes.select(*SERIES, "close_price"), SERIES, "left")


def quote_trade_timeline(trades_with_avg: DataFrame, quotes: DataFrame) -> DataFrame:
    """Trades (tagged T) and quotes (tagged Q) of each series in one order, with the
    last trade's price and average carried onto every row.

    Order: ``event_tm``, then trades before quotes, then ``event_seq_nb``.
    """
    rows = union_timeline(quotes, trades_with_avg).withColumn(
        "_kind", F.when(F.col("rec_type") == "T", 0).otherwise(1)
    )
    filled = forward_fill(rows, SERIES, ["event_tm", "_kind", "event_seq_nb"], ["_trade"], ["_last"])
    return filled.select(
        "rec_type", *KEY, "trade_price", "bid_price", "ask_price",
        F.col("_last.trade_price").alias("last_trade_price"),
        F.col("_last.mov_avg_pr").alias("last_mov_avg_pr"),
    )


def trade_prevailing_quote(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each trade with the quote prevailing at its time in its series, and the mid price."""
    matched = asof_fill(
        trades.select(*KEY, "trade_price"), quotes.select(*KEY, "bid_price", "ask_price"), SERIES,
        ["bid_price", "ask_price"],
    )
    return matched.select(
        *KEY, "trade_price", "bid_price", "ask_price",
        ((F.col("bid_price") + F.col("ask_price")) / 2).cast("double").alias("mid"),
    )


def daily_ohlcv(trades: DataFrame) -> DataFrame:
    """Open, high, low, close, volume and trade count per series and date."""
    order = last_trade_order()
    return trades.groupBy(*SERIES).agg(
        F.min_by("trade_price", order).alias("open"),
        F.max("trade_price").alias("high"),
        F.min("trade_price").alias("low"),
        F.max_by("trade_price", order).alias("close"),
        F.sum("trade_size").cast("long").alias("volume"),
        F.count(F.lit(1)).alias("trades"),
    )


def daily_vwap(trades: DataFrame) -> DataFrame:
    """Volume-weighted average price per series and date; null when volume is zero."""
    agg = trades.groupBy(*SERIES).agg(
        F.sum("trade_size").cast("long").alias("volume"),
        F.sum(F.col("trade_price") * F.col("trade_size")).alias("_notional"),
    )
    return agg.select(
        *SERIES, "volume",
        F.when(F.col("volume") != 0, F.col("_notional").cast("double") / F.col("volume")).alias("vwap"),
    )


def last_quote_of_day(quotes: DataFrame) -> DataFrame:
    """Final quote of each series and date, crossed or not."""
    cols = ["event_tm", "event_seq_nb", "bid_price", "bid_size", "ask_price", "ask_size"]
    last = quotes.groupBy(*SERIES).agg(F.max_by(F.struct(*cols), last_trade_order()).alias("q"))
    return last.select(*SERIES, *[F.col("q")[c].alias(c) for c in cols])


def quotes_without_trade(enriched: DataFrame) -> DataFrame:
    """Per series and date: quotes, those with no earlier trade and those with no prior close."""
    return enriched.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count(F.when(F.col("last_trade_price").isNull(), 1)).alias("no_trade"),
        F.count(F.when(F.col("bid_pr_mv").isNull(), 1)).alias("no_close"),
    )


def spread(quotes: DataFrame) -> DataFrame:
    return quotes.withColumn("spread", F.col("ask_price") - F.col("bid_price"))


def crossed_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes with the bid at or above the ask: ``crossed`` when above, ``locked`` when equal."""
    return spread(quotes).where(F.col("bid_price") >= F.col("ask_price")).select(
        *KEY, "bid_price", "ask_price", "spread",
        F.when(F.col("bid_price") > F.col("ask_price"), "crossed").otherwise("locked").alias("state"),
    )


def quote_spread_stats(quotes: DataFrame) -> DataFrame:
    """Quoted spread per series and date: count, exact mean as double, min, max, crossed, locked."""
    return spread(quotes).groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("quotes"),
        (F.sum("spread").cast("double") / F.count("spread")).alias("avg_spread"),
        F.min("spread").alias("min_spread"),
        F.max("spread").alias("max_spread"),
        F.count(F.when(F.col("spread") < 0, 1)).alias("crossed"),
        F.count(F.when(F.col("spread") == 0, 1)).alias("locked"),
    )


def trade_bars(trades: DataFrame, minutes: int = 30) -> DataFrame:
    """Fixed wall-clock bars per symbol and exchange: count, volume, first, last, mean price."""
    order = last_trade_order()
    bars = trades.withColumn("bar_start", slice_start(F.col("event_tm"), minutes))
    return bars.groupBy("bar_start", "symbol", "exchange").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("trade_size").cast("long").alias("volume"),
        F.min_by("trade_price", order).alias("first_price"),
        F.max_by("trade_price", order).alias("last_price"),
        (F.sum("trade_price").cast("double") / F.count("trade_price")).alias("avg_price"),
    )


def intraday_volume_profile(trades: DataFrame, minutes: int = 30) -> DataFrame:
    """Average share of a series' daily volume traded in each bar of the day.

    Per symbol, exchange and bar time (``HH:mm`` of the bar start), the share
    of that day's volume is averaged over the sessions the series traded with
    non-zero volume; a session without trades in the bar counts as zero.
    Everything is aggregated map-side; no step holds a series in one task.
    """
    bars = trades.select(
        *SERIES, F.substring(slice_start(F.col("event_tm"), minutes).cast("string"), 12, 5).alias("bar_time"), "trade_size"
    )
    per_bar = bars.groupBy(*SERIES, "bar_time").agg(F.sum("trade_size").alias("_v"))
    per_day = trades.groupBy(*SERIES).agg(F.sum("trade_size").alias("_dv")).where(F.col("_dv") != 0)
    sessions = per_day.groupBy("symbol", "exchange").agg(F.count(F.lit(1)).alias("sessions"))
    shares = per_bar.join(per_day, SERIES).select(
        "symbol", "exchange", "bar_time", (F.col("_v") / F.col("_dv")).alias("_share")
    )
    return (
        shares.groupBy("symbol", "exchange", "bar_time")
        .agg(F.sum("_share").alias("_sum"))
        .join(sessions, ["symbol", "exchange"])
        .select("symbol", "exchange", "bar_time", "sessions", (F.col("_sum") / F.col("sessions")).alias("avg_volume_share"))
    )


def top_symbols_by_volume(trades: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most traded symbols by volume per date over all exchanges (ties by symbol)."""
    volume = trades.groupBy("trade_dt", "symbol").agg(F.sum("trade_size").cast("long").alias("volume"))
    rank = F.row_number().over(Window.partitionBy("trade_dt").orderBy(F.desc("volume"), F.asc("symbol")))
    return (
        volume.withColumn("volume_rank", rank)
        .where(F.col("volume_rank") <= n)
        .select("trade_dt", F.col("volume_rank").cast("int").alias("volume_rank"), "symbol", "volume")
    )


def distinct_symbols(events: DataFrame) -> DataFrame:
    """Distinct symbols per date and exchange.

    Symbols per date and exchange are few (thousands), so the distinct set is
    reduced map-side by a two-level group-by and counted exactly; this is as
    cheap as a sketch at this cardinality and needs no error allowance.
    """
    known = events.where(F.col("symbol").isNotNull() & F.col("exchange").isNotNull())
    pairs = known.groupBy("trade_dt", "exchange", "symbol").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("trade_dt", "exchange").agg(F.count(F.lit(1)).alias("symbols"))


def trade_price_quantiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile price per symbol and date (mergeable sketch)."""
    q = F.percentile_approx("trade_price", [0.5, 0.95], accuracy)
    return trades.groupBy("trade_dt", "symbol").agg(F.count(F.lit(1)).alias("trades"), q.alias("_q")).select(
        "trade_dt", "symbol", "trades", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")
    )


def spread_quantiles(quotes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of the quoted spread per series and date."""
    q = F.percentile_approx("spread", [0.25, 0.5, 0.75], accuracy)
    return spread(quotes).groupBy(*SERIES).agg(F.count(F.lit(1)).alias("quotes"), q.alias("_q")).select(
        *SERIES, "quotes", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")
    )


def symbol_report(trades: DataFrame, quotes: DataFrame, days: DataFrame) -> DataFrame:
    """One row per date and traded symbol over all exchanges together: prices, volume,
    volume-weighted price, counts, and the change from the close of the session before.

    Trades are ordered by time, sequence, then exchange.
    """
    order = F.struct("event_tm", "event_seq_nb", "exchange")
    priced = F.when(F.col("trade_price").isNotNull(), F.col("trade_size").cast("long"))
    daily = trades.groupBy("trade_dt", "symbol").agg(
        F.min_by("trade_price", order).alias("open"),
        F.max("trade_price").alias("high"),
        F.min("trade_price").alias("low"),
        F.max_by("trade_price", order).alias("close"),
        F.coalesce(F.sum(F.col("trade_size").cast("long")), F.lit(0)).alias("volume"),
        F.when(
            F.sum(priced) != 0, F.sum(F.col("trade_price") * F.col("trade_size")).cast("double") / F.sum(priced)
        ).alias("vwap"),
        F.count(F.lit(1)).alias("trades"),
    )
    quoted = quotes.groupBy("trade_dt", "symbol").agg(F.count(F.lit(1)).alias("quotes"))
    # ``days`` has one row per trading date.
    served = F.broadcast(days.select("trade_dt", "next_dt"))
    earlier = daily.join(served, "trade_dt").select(F.col("next_dt").alias("trade_dt"), "symbol", F.col("close").alias("prior_close"))
    return daily.join(quoted, ["trade_dt", "symbol"], "left").join(earlier, ["trade_dt", "symbol"], "left").select(
        "trade_dt", "symbol", "open", "high", "low", "close", "volume", "vwap", "trades",
        F.coalesce("quotes", F.lit(0)).alias("quotes"), "prior_close",
        (F.col("close") - F.col("prior_close")).alias("change"),
    )


def best_bid_offer(quotes: DataFrame) -> DataFrame:
    """At every quote, the best bid and ask across the symbol's exchanges that day.

    Each exchange contributes its latest quote at or before the quote's time
    (the quote itself for its own exchange). The other exchanges are found by
    an as-of scan per (symbol, date, exchange), one probe per quote and other
    exchange, and the probes are folded back per quote with an aggregate.
    """
    base = quotes.select(*KEY, "bid_price", "ask_price")
    # Exchanges quoting each symbol and date: a handful per group.
    venues = base.groupBy("trade_dt", "symbol").agg(F.collect_set("exchange").alias("_venues"))
    probes = (
        base.select(*KEY)
        .join(venues, ["trade_dt", "symbol"])
        .select(*KEY, F.explode("_venues").alias("venue"))
        .where(F.col("venue") != F.col("exchange"))
    )
    others = asof_fill(
        probes,
        base.select("trade_dt", "symbol", F.col("exchange").alias("venue"), "event_tm", "event_seq_nb",
                    F.struct("bid_price", "ask_price").alias("_q")),
        ["trade_dt", "symbol", "venue"],
        ["_q"],
    ).select(*KEY, F.col("_q.bid_price").alias("bid_price"), F.col("_q.ask_price").alias("ask_price"),
             F.col("_q").isNotNull().alias("_seen"))
    own = base.select(*KEY, "bid_price", "ask_price", F.lit(True).alias("_seen"))
    return own.unionByName(others).groupBy(*KEY).agg(
        F.max("bid_price").alias("best_bid"),
        F.min("ask_price").alias("best_ask"),
        F.count(F.when(F.col("_seen"), 1)).cast("int").alias("exchanges"),
    )


def as_date(day) -> dt.date:
    """A processing date given as ``date`` or ISO text."""
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
