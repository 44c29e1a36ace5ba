"""Quotes of several exchanges side by side: crossed markets and trade-throughs.

An exchange's standing quote for a symbol is its latest quote of the day; it
stands until the exchange replaces it. At each point in time it is found by an
as-of scan per symbol and exchange, so a busy symbol stays cut into time slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.operators.series import asof_fill, forward_fill, previous_values
from tapeline.schema import KEY
from tapeline.sources.tables import cut_lineage

SYMBOL_DAY = ["trade_dt", "symbol"]


def standing_quotes(points: DataFrame, quotes: DataFrame) -> DataFrame:
    """``points`` (with ``trade_dt, symbol, event_tm``) times the exchanges that quote
    the symbol that day, as ``venue``, each with its standing ``bid_price`` and
    ``ask_price``. A point before an exchange's first quote has nulls.

    The rows grow with the number of exchanges, not with the quotes of a symbol.
    """
    venues = quotes.groupBy(*SYMBOL_DAY).agg(F.collect_set("exchange").alias("_venues"))
    probes = points.join(venues, SYMBOL_DAY).select(*points.columns, F.explode("_venues").alias("venue"))
    if "exchange" in points.columns:
        probes = probes.where(F.col("venue") != F.col("exchange"))
    offered = quotes.select(
        *SYMBOL_DAY, F.col("exchange").alias("venue"), "event_tm", "event_seq_nb", "bid_price", "ask_price"
    )
    return asof_fill(probes, offered, [*SYMBOL_DAY, "venue"], ["bid_price", "ask_price"])


def _between(bid: Column, ask: Column) -> Column:
    """Bid less ask where two different exchanges quote them; else null."""
    return F.when(bid["venue"] != ask["venue"], bid["price"] - ask["price"])


def crossing(quotes: DataFrame) -> DataFrame:
    """At every instant with a quote of the symbol, by how much the best bid exceeds
    the best ask of another exchange (``cross``; negative or null if it doesn't)."""
    instants = quotes.select(*SYMBOL_DAY, "event_tm").distinct()
    offer = lambda price: F.when(F.col(price).isNotNull(), F.struct(F.col(price).alias("price"), "venue"))
    sides = standing_quotes(instants, quotes).groupBy(*SYMBOL_DAY, "event_tm").agg(
        F.sort_array(F.collect_list(offer("bid_price")), asc=False).alias("bids"),
        F.sort_array(F.collect_list(offer("ask_price"))).alias("asks"),
    )
    # If one exchange has both the best bid and the best ask, the second best of either side decides.
    bid, ask = (lambda i: F.get("bids", F.lit(i))), (lambda i: F.get("asks", F.lit(i)))
    best = F.greatest(_between(bid(0), ask(0)), _between(bid(0), ask(1)), _between(bid(1), ask(0)))
    return sides.select(*SYMBOL_DAY, "event_tm", best.alias("cross"))


def crossed_market_periods(quotes: DataFrame) -> DataFrame:
    """Unbroken periods in which one exchange bids more for a symbol than another asks.

    ``end_tm`` is the first instant after the period at which the market isn't
    crossed, null if the day's quotes end before; ``max_cross`` is the widest
    crossing. A period may span any number of time slices.
    """
    state = cut_lineage(crossing(quotes).withColumn("crossed", F.coalesce(F.col("cross") > 0, F.lit(False))), "crossing")
    known = previous_values(state, SYMBOL_DAY, ["event_tm"], ["crossed"], ["was_crossed"])
    begins = F.col("crossed") & ~F.coalesce("was_crossed", F.lit(False))
    marked = cut_lineage(known.withColumn("_start", F.when(begins, F.col("event_tm"))), "crossing-starts")
    # Instants after a period, up to the next one, still carry its start: the first of them ends it.
    periods = forward_fill(marked, SYMBOL_DAY, ["event_tm"], ["_start"], ["start_tm"]).where(F.col("start_tm").isNotNull())
    return periods.groupBy(*SYMBOL_DAY, "start_tm").agg(
        F.min(F.when(~F.col("crossed"), F.col("event_tm"))).alias("end_tm"),
        F.max(F.when(F.col("crossed"), F.col("cross"))).alias("max_cross"),
    )


def trade_throughs(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Trades above the lowest ask or below the highest bid that another exchange was
    quoting at that moment, one row per trade and side.

    ``best_exchange`` quotes the better price, on ties the first by name;
    ``excess`` is how much worse the trade was.
    """
    points = trades.where(F.col("trade_price").isNotNull()).select(*KEY, "trade_price", "trade_size")
    found = standing_quotes(points, quotes)
    offer = lambda price: F.struct(F.col(price).alias("price"), "venue")
    best = found.groupBy(*points.columns).agg(
        F.min(F.when(F.col("ask_price").isNotNull(), offer("ask_price"))).alias("ask"),
        F.min_by(offer("bid_price"), F.when(F.col("bid_price").isNotNull(), F.struct(-F.col("bid_price"), "venue"))).alias("bid"),
    )
    side = lambda name, excess: F.struct(
        F.lit(name).alias("side"), F.col(name)["price"].alias("best_price"), F.col(name)["venue"].alias("best_exchange"),
        excess.alias("excess"),
    )
    sides = F.array(
        side("ask", F.col("trade_price") - F.col("ask.price")), side("bid", F.col("bid.price") - F.col("trade_price"))
    )
    return best.select(*points.columns, F.explode(sides).alias("s")).where("s.excess > 0").select(
        *KEY, "s.side", "trade_price", "trade_size", "s.best_price", "s.best_exchange", "s.excess"
    )
