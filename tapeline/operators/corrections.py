"""End-of-day reconciliation of resent and corrected events.

Every reduction here is a ``groupBy`` aggregate, never a window over the event
key: aggregates combine map-side before the shuffle, so an event resent very
many times (a hot group of copies) is reduced in every task before one row per
task reaches the reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.operators.closes import last_trade_order
from tapeline.operators.selection import filter_quotes, project_quotes
from tapeline.schema import CORRECTED_COLUMNS, KEY, QUOTE_VALUES, SERIES, TRADE_VALUES, VALUES, VERSIONS

EVENT = ["rec_type"] + KEY


def with_known_series(events: DataFrame) -> DataFrame:
    """Rows that can be placed in a series: symbol and exchange are set."""
    return events.where(F.col("symbol").isNotNull() & F.col("exchange").isNotNull())


def version_order(prefix: Column) -> Column:
    """Ordering of an event's versions: ``prefix`` (an arrival time), then its own values.

    Trades compare ``trade_price, trade_size``; quotes ``bid_price, bid_size,
    ask_price, ask_size``. Struct ordering puts nulls lowest.
    """
    is_t = F.col("rec_type") == "T"
    return F.struct(
        prefix.alias("at"),
        F.when(is_t, F.col("trade_price")).otherwise(F.col("bid_price")).alias("p1"),
        F.when(is_t, F.col("trade_size")).otherwise(F.col("bid_size")).alias("s1"),
        F.when(~is_t, F.col("ask_price")).alias("p2"),
        F.when(~is_t, F.col("ask_size")).alias("s2"),
    )


def own_values(events: DataFrame) -> DataFrame:
    """Null out the other record type's value columns."""
    is_t = F.col("rec_type") == "T"
    return events.select(
        *[c for c in events.columns if c not in VALUES],
        *[F.when(is_t, F.col(c)).alias(c) for c in TRADE_VALUES],
        *[F.when(~is_t, F.col(c)).alias(c) for c in QUOTE_VALUES],
    )


def latest_version(events: DataFrame) -> DataFrame:
    """One row per ``rec_type`` and event key: the version that arrived last.

    Ties in ``arrival_tm`` go to the greatest value columns in order, which is
    repeatable. Exact repeats collapse. Rows with a null symbol or exchange are
    dropped. The result is idempotent.
    """
    # The order holds all values of an event, so it is all that is sorted and shuffled.
    last = with_known_series(events).groupBy(*EVENT).agg(F.max(version_order(F.col("arrival_tm"))).alias("v"))
    is_t = F.col("rec_type") == "T"
    values = {"trade_price": "p1", "trade_size": "s1", "bid_price": "p1", "bid_size": "s1", "ask_price": "p2", "ask_size": "s2"}
    return last.select(
        *EVENT,
        *[F.when(is_t if c in TRADE_VALUES else ~is_t, F.col("v")[part]).alias(c) for c, part in values.items()],
        F.col("v.at").alias("arrival_tm"),
    ).select(CORRECTED_COLUMNS)


def version_history(events: DataFrame) -> DataFrame:
    """Every version of each event with the period in which it was current.

    Of the rows that arrive at one time the latest version counts, and a version
    that repeats the values before it continues them. ``version_nb`` counts from 1;
    ``valid_to`` is null for the version that still holds. An event has at most one
    row for each arrival time by the time its versions are put in order.
    """
    versions = own_values(with_known_series(events).select(*EVENT, *VALUES, "arrival_tm"))
    arrived = versions.groupBy(*EVENT, "arrival_tm").agg(
        F.max(F.struct(version_order(F.col("arrival_tm")).alias("o"), F.struct(*VALUES).alias("values"))).alias("v")
    )
    order = Window.partitionBy(*EVENT).orderBy("arrival_tm")
    changes = arrived.select(*EVENT, "arrival_tm", F.col("v.values").alias("values")).withColumn(
        "before", F.lag("values").over(order)
    )
    kept = changes.where(F.col("before").isNull() | ~F.col("values").eqNullSafe(F.col("before")))
    return kept.select(
        *EVENT,
        F.row_number().over(order).alias("version_nb"),
        *[F.col("values")[c].alias(c) for c in VALUES],
        F.col("arrival_tm").alias("valid_from"),
        F.lead("arrival_tm").over(order).alias("valid_to"),
    ).select(VERSIONS.fieldNames())


def daily_restatements(events: DataFrame) -> DataFrame:
    """Series whose daily close, high, low or volume late rows have changed.

    Published figures use the rows that had arrived by the end of the trade date,
    final figures all of them. Both versions of an event come from one aggregate,
    so the landed rows are read and shuffled once.
    """
    rows = with_known_series(events.where(F.col("rec_type") == "T")).select(*KEY, *TRADE_VALUES, "arrival_tm")
    version = F.struct("arrival_tm", *TRADE_VALUES)
    in_time = F.to_date("arrival_tm") <= F.col("trade_dt")
    both = rows.groupBy(*KEY).agg(F.max(F.when(in_time, version)).alias("published"), F.max(version).alias("final"))
    figures = []
    for side in ("published", "final"):
        price = F.col(f"{side}.trade_price")
        known = F.when(F.col(side).isNotNull(), last_trade_order())
        figures += [
            F.max_by(price, known).alias(f"{side}_close"),
            F.max(price).alias(f"{side}_high"),
            F.min(price).alias(f"{side}_low"),
            F.coalesce(F.sum(f"{side}.trade_size"), F.lit(0)).cast("long").alias(f"{side}_volume"),
        ]
    names = ("close", "high", "low", "volume")
    same = [F.col(f"published_{n}").eqNullSafe(F.col(f"final_{n}")) for n in names]
    return (
        both.groupBy(*SERIES).agg(*figures)
        .where(~F.least(*same))
        .select(*SERIES, *[f"{side}_{n}" for n in names for side in ("published", "final")])
    )


def latest_trades(corrected: DataFrame) -> DataFrame:
    """Corrected trades: key, price and size."""
    return corrected.where(F.col("rec_type") == "T").select(*KEY, *TRADE_VALUES)


def latest_quotes(corrected: DataFrame) -> DataFrame:
    """Corrected quotes: key, bid and ask."""
    return project_quotes(filter_quotes(corrected))


def collect_price_versions(trades: DataFrame) -> DataFrame:
    """Per trade event: the ascending distinct non-null prices of its versions, and row count."""
    rows = with_known_series(trades.where(F.col("rec_type") == "T"))
    return rows.groupBy(*KEY).agg(
        F.sort_array(F.collect_set("trade_price")).alias("trade_prices"),
        F.count(F.lit(1)).alias("versions"),
    )


def attach_price_versions(trades: DataFrame) -> DataFrame:
    """Every trade row kept, each with all prices its event ever had.

    The set is aggregated per key (combined map-side) and joined back, so a
    key with many rows is never gathered into one window partition; adaptive
    execution splits a skewed key on the row side of the join.
    """
    rows = with_known_series(trades.where(F.col("rec_type") == "T")).select(*KEY, "trade_price")
    sets = rows.groupBy(*KEY).agg(F.sort_array(F.collect_set("trade_price")).alias("trade_prices"))
    return rows.join(sets, KEY, "inner").select(*KEY, "trade_price", "trade_prices")


def correction_audit(events: DataFrame) -> DataFrame:
    """Events whose versions disagree: counts, first and final price, arrival range."""
    rows = with_known_series(events).select(*EVENT, *VALUES, "arrival_tm")
    # One row per distinct tuple of all six value columns first; nulls group together.
    tuples = rows.groupBy(*EVENT, *VALUES).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("arrival_tm").alias("first_at"),
        F.max("arrival_tm").alias("last_at"),
    )
    audit = tuples.groupBy(*EVENT).agg(
        F.sum("n").alias("versions"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.min(version_order(F.col("first_at"))).alias("first_v"),
        F.max(version_order(F.col("last_at"))).alias("final_v"),
        F.min("first_at").alias("first_arrival"),
        F.max("last_at").alias("last_arrival"),
    )
    return audit.where(F.col("distinct_values") > 1).select(
        *EVENT,
        "versions",
        "distinct_values",
        F.col("first_v.p1").alias("first_price"),
        F.col("final_v.p1").alias("final_price"),
        "first_arrival",
        "last_arrival",
    )


def resend_report(events: DataFrame) -> DataFrame:
    """Per delivery batch: rows that were new events, exact resends, or changed versions.

    A row is compared with rows of its event in strictly earlier arrivals. It
    is new if there are none, a resend if one of them carries identical values,
    else changed. Two aggregates answer this without pairing rows: the first
    arrival of each event, and the first arrival of each (event, values) tuple.
    """
    rows = with_known_series(events).select(*EVENT, *VALUES, "arrival_tm", "batch_id")
    first_of_event = rows.groupBy(*EVENT).agg(F.min("arrival_tm").alias("event_first"))
    first_of_tuple = rows.groupBy(*EVENT, *VALUES).agg(F.min("arrival_tm").alias("tuple_first"))
    classified = rows.join(first_of_event, EVENT).join(
        first_of_tuple, [rows[c].eqNullSafe(first_of_tuple[c]) for c in EVENT + VALUES]
    ).select(
        rows["batch_id"],
        rows["arrival_tm"],
        F.when(rows["arrival_tm"] == F.col("event_first"), "new")
        .when(F.col("tuple_first") < rows["arrival_tm"], "resend")
        .otherwise("changed")
        .alias("kind"),
    )
    return classified.groupBy("batch_id").agg(
        F.max("arrival_tm").alias("arrival_tm"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("kind") == "new", 1)).alias("new_events"),
        F.count(F.when(F.col("kind") == "resend", 1)).alias("resends"),
        F.count(F.when(F.col("kind") == "changed", 1)).alias("changed"),
    )


def late_arrival_report(events: DataFrame) -> DataFrame:
    """Rows and distinct events per trade date, exchange and days between trade and arrival."""
    rows = events.where(F.col("exchange").isNotNull()).select(
        "trade_dt",
        "exchange",
        F.datediff(F.to_date("arrival_tm"), F.col("trade_dt")).cast("int").alias("days_late"),
        # Null parts count as a value: the struct itself is never null.
        F.struct("rec_type", "symbol", "event_tm", "event_seq_nb").alias("event"),
    )
    per_event = rows.groupBy("trade_dt", "exchange", "days_late", "event").agg(F.count(F.lit(1)).alias("n"))
    return per_event.groupBy("trade_dt", "exchange", "days_late").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("events")
    )


VALIDATION_RULES = [
    "partition_mismatch",
    "null_key",
    "trade_missing_price",
    "trade_has_quote",
    "quote_missing_side",
    "quote_has_trade",
    "crossed_quote",
    "nonpositive",
    "exact_repeat",
]


def landing_validation(events: DataFrame) -> DataFrame:
    """Violations of the common event's rules, one row per rule, all rules present."""
    is_t, is_q = F.col("rec_type") == "T", F.col("rec_type") == "Q"
    any_quote = F.greatest(*[F.col(c).isNotNull() for c in QUOTE_VALUES])
    any_trade = F.greatest(*[F.col(c).isNotNull() for c in TRADE_VALUES])
    checks = {
        "partition_mismatch": ~F.col("partition").eqNullSafe(F.col("rec_type")),
        "null_key": F.col("symbol").isNull() | F.col("exchange").isNull(),
        "trade_missing_price": is_t & (F.col("trade_price").isNull() | F.col("trade_size").isNull()),
        "trade_has_quote": is_t & any_quote,
        "quote_missing_side": is_q & ~F.least(*[F.col(c).isNotNull() for c in QUOTE_VALUES]),
        "quote_has_trade": is_q & any_trade,
        "crossed_quote": is_q & (F.col("bid_price") > F.col("ask_price")),
        "nonpositive": F.greatest(*[F.coalesce(F.col(c) <= 0, F.lit(False)) for c in VALUES]),
    }
    counts = events.agg(*[F.count(F.when(cond, 1)).alias(name) for name, cond in checks.items()])
    stacked = ", ".join(f"'{r}', `{r}`" for r in checks)
    per_rule = counts.selectExpr(f"stack({len(checks)}, {stacked}) as (rule, violations)")
    repeats = (
        events.groupBy(*events.columns)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("violations"))
        .select(F.lit("exact_repeat").alias("rule"), "violations")
    )
    return per_rule.unionByName(repeats).select("rule", F.col("violations").cast("long").alias("violations"))


def symbol_daily_activity(events: DataFrame, corrected: DataFrame) -> DataFrame:
    """Raw rows and corrected trades and quotes per date, symbol and exchange, with raw share."""
    raw = events.groupBy("trade_dt", "symbol", "exchange").agg(F.count(F.lit(1)).alias("raw_rows"))
    kept = corrected.groupBy("trade_dt", "symbol", "exchange").agg(
        F.count(F.when(F.col("rec_type") == "T", 1)).alias("trades"),
        F.count(F.when(F.col("rec_type") == "Q", 1)).alias("quotes"),
    )
    day_total = raw.groupBy("trade_dt").agg(F.sum("raw_rows").alias("day_rows"))
    joined = raw.join(
        kept,
        [raw[c].eqNullSafe(kept[c]) for c in ("trade_dt", "symbol", "exchange")],
        "left",
    ).select(raw["*"], kept["trades"], kept["quotes"])
    return joined.join(day_total, "trade_dt").select(
        "trade_dt",
        "symbol",
        "exchange",
        "raw_rows",
        F.coalesce("trades", F.lit(0)).cast("long").alias("trades"),
        F.coalesce("quotes", F.lit(0)).cast("long").alias("quotes"),
        (F.col("raw_rows") / F.col("day_rows")).cast("double").alias("share"),
    )
