"""Keeping the stored enriched quotes current as late rows arrive.

What a date's enriched quotes are made from is its corrected trades and quotes and
the closes of the session before. A digest of these inputs is logged for each date
beside the table. Late rows are checked against it, so resends and versions that
lose to a stored one rewrite nothing, and a correction rewrites its own date and,
if it moves a close, the next session.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.operators import analytics as A
from tapeline.operators import closes as C
from tapeline.operators import corrections as K
from tapeline.plans.eod import landed_events
from tapeline.schema import ENRICHED, KEY, QUOTE_VALUES
from tapeline.sources.tables import cut_lineage, dates_in, path_exists, read_stored, temporary_stages, write_by_date

LOG = "trade_dt date, seq long, inputs string"


def _digest(*cols: str) -> Column:
    """A digest of a group of rows that doesn't depend on their order, nulls told from values."""
    row = F.xxhash64(*cols, *[F.col(c).isNull() for c in cols])
    return F.concat_ws("/", F.count(F.lit(1)), F.sum(row.cast("decimal(38,0)")))


def input_digests(trades: DataFrame, quotes: DataFrame, closes: DataFrame) -> DataFrame:
    """``trade_dt, inputs`` for every date with trades, quotes or closes to compare with."""
    parts = [
        trades.groupBy("trade_dt").agg(_digest(*KEY, "trade_price").alias("_0")),
        quotes.groupBy("trade_dt").agg(_digest(*KEY, *QUOTE_VALUES).alias("_1")),
        closes.groupBy("trade_dt").agg(_digest("trade_dt", "symbol", "exchange", "close_price").alias("_2")),
    ]
    joined = parts[0].join(parts[1], "trade_dt", "full").join(parts[2], "trade_dt", "full")
    return joined.select("trade_dt", F.concat_ws(" ", *[F.coalesce(f"_{i}", F.lit("-")) for i in range(3)]).alias("inputs"))


def _logged(spark: SparkSession, log: str) -> tuple[dict[dt.date, str], int]:
    """The last digest logged for each date, and the last sequence number: calendar-sized."""
    if not path_exists(spark, log):
        return {}, 0
    rows = spark.read.schema(LOG).parquet(log).groupBy("trade_dt").agg(F.max(F.struct("seq", "inputs")).alias("last")).collect()
    return {r.trade_dt: r.last.inputs for r in rows}, max(r.last.seq for r in rows)


def refresh_enriched_quotes(events: DataFrame, out: str, late: DataFrame | None = None) -> DataFrame:
    """Bring the enriched quotes stored at ``out`` up to date with all landed ``events``.

    ``late`` holds the rows that have arrived since the last refresh (they are part
    of ``events`` too); only their dates and the sessions after them are checked.
    Without it, or on a first run, every date is. Dates to rewrite are logged as
    open before the write, so an interrupted refresh is made good by the next one,
    whichever rows that one brings.
    """
    spark = events.sparkSession
    log = f"{out}/_inputs"
    landed = K.with_known_series(landed_events(events))
    known, seq = _logged(spark, log)
    with temporary_stages(spark):
        if late is None or not known:
            sessions = dates_in(landed)
            asked = set(sessions)
        else:
            arrived = dates_in(K.with_known_series(landed_events(late)))
            sessions = sorted({*known, *arrived})
            following = {d: after for d, after in zip(sessions, sessions[1:])}
            asked = {*arrived, *(following[d] for d in arrived if d in following), *(d for d, i in known.items() if not i)}
        if asked:
            earlier = {after: d for d, after in zip(sessions, sessions[1:])}
            needed = asked | {earlier[d] for d in asked if d in earlier}
            # Trades and quotes lie apart, so each step reads only the ones it works on.
            latest = K.latest_version(landed.where(F.col("trade_dt").isin(needed)))
            fixed = cut_lineage(latest, "corrected", by=["trade_dt", "rec_type"])
            days = C.sessions(spark.createDataFrame([(d,) for d in sessions], "trade_dt date"))
            trades, quotes = K.latest_trades(fixed), K.latest_quotes(fixed)
            closes = cut_lineage(C.prior_day_close(trades, days), "closes")  # for the digests and for the quotes
            inputs = {r.trade_dt: r.inputs for r in input_digests(trades, quotes, closes).collect() if r.trade_dt in asked}
            stale = [d for d, i in sorted(inputs.items()) if known.get(d) != i]
            if stale:
                note = lambda n, text: spark.createDataFrame([(d, n, text(d)) for d in stale], LOG).coalesce(1).write.mode("append").parquet(log)
                note(seq + 1, lambda d: "")
                changed = F.col("trade_dt").isin(stale)
                write_by_date(A.enrich_quotes(trades.where(changed), quotes.where(changed), days, closes=closes), out, stale)
                note(seq + 2, inputs.get)
    return read_stored(spark, out, ENRICHED)
