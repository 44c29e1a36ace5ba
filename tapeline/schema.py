"""Column names, types and schemas shared by every stage."""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 6)
PRICE_DIFF = T.DecimalType(19, 6)

# A series is one symbol on one exchange on one trade date.
SERIES = ["trade_dt", "symbol", "exchange"]
# The event key: rows sharing it are versions of one event.
KEY = ["trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb"]

TRADE_VALUES = ["trade_price", "trade_size"]
QUOTE_VALUES = ["bid_price", "bid_size", "ask_price", "ask_size"]
VALUES = TRADE_VALUES + QUOTE_VALUES

# The common event written by ingest, in landing-store order.
EVENT_FIELDS = [
    ("partition", T.StringType()),
    ("trade_dt", T.DateType()),
    ("rec_type", T.StringType()),
    ("symbol", T.StringType()),
    ("event_tm", T.TimestampNTZType()),
    ("event_seq_nb", T.LongType()),
    ("exchange", T.StringType()),
    ("trade_price", PRICE),
    ("trade_size", T.IntegerType()),
    ("bid_price", PRICE),
    ("bid_size", T.IntegerType()),
    ("ask_price", PRICE),
    ("ask_size", T.IntegerType()),
    ("arrival_tm", T.TimestampNTZType()),
]

INGESTED = T.StructType(
    [T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(n, t) for n, t in EVENT_FIELDS]
    + [T.StructField("raw_line", T.StringType()), T.StructField("reject_reason", T.StringType())]
)
INGESTED_COLUMNS = INGESTED.fieldNames()

# Raw feed lines as they are delivered: one row per line of a feed file.
FEED_LINES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("file_modified", T.TimestampNTZType()),
    ]
)

# Landed events as market_events holds them.
LANDED = T.StructType(
    [T.StructField(n, t) for n, t in EVENT_FIELDS] + [T.StructField("batch_id", T.StringType())]
)

# End-of-day output: one row per record type and event key.
CORRECTED = T.StructType(
    [T.StructField("rec_type", T.StringType())]
    + [T.StructField(n, t) for n, t in EVENT_FIELDS if n in KEY or n in VALUES]
    + [T.StructField("arrival_tm", T.TimestampNTZType())]
)
CORRECTED_COLUMNS = [
    "rec_type", "trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb",
    "trade_price", "trade_size", "bid_price", "bid_size", "ask_price", "ask_size", "arrival_tm",
]

# The flagship result: one row per corrected quote.
ENRICHED = T.StructType(
    [
        T.StructField("trade_dt", T.DateType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("event_tm", T.TimestampNTZType()),
        T.StructField("event_seq_nb", T.LongType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("bid_price", PRICE),
        T.StructField("bid_size", T.IntegerType()),
        T.StructField("ask_price", PRICE),
        T.StructField("ask_size", T.IntegerType()),
        T.StructField("last_trade_price", PRICE),
        T.StructField("last_mov_avg_pr", T.DoubleType()),
        T.StructField("bid_pr_mv", PRICE_DIFF),
        T.StructField("ask_pr_mv", PRICE_DIFF),
    ]
)
ENRICHED_COLUMNS = ENRICHED.fieldNames()

# Every version of each event with the period in which it was current.
VERSIONS = T.StructType(
    [T.StructField("rec_type", T.StringType())]
    + [T.StructField(n, dict(EVENT_FIELDS)[n]) for n in KEY]
    + [T.StructField("version_nb", T.IntegerType())]
    + [T.StructField(n, dict(EVENT_FIELDS)[n]) for n in VALUES]
    + [T.StructField("valid_from", T.TimestampNTZType()), T.StructField("valid_to", T.TimestampNTZType())]
)

# The consolidated report per date and symbol.
SYMBOL_REPORT = T.StructType(
    [T.StructField("trade_dt", T.DateType()), T.StructField("symbol", T.StringType())]
    + [T.StructField(n, PRICE) for n in ("open", "high", "low", "close")]
    + [T.StructField("volume", T.LongType()), T.StructField("vwap", T.DoubleType())]
    + [T.StructField(n, T.LongType()) for n in ("trades", "quotes")]
    + [T.StructField("prior_close", PRICE), T.StructField("change", PRICE_DIFF)]
)

# Run history rows appended by each job run.
RUN_HISTORY = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("job_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("updated_tm", T.TimestampNTZType()),
    ]
)
