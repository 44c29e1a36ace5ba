"""Feed lines to common events: one typed row per line, bad lines quarantined.

Both parsers are chains of ``select`` projections of native column
expressions (each parsed piece computed once), so parsing runs inside
whole-stage code generation, needs no shuffle, and a bad line can never fail
the job: it becomes a ``B`` row carrying the raw line
and the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions.fields import (
    field,
    json_key,
    json_integer,
    json_price,
    json_string,
    parse_json_object,
    split_fields,
)
from tapeline.functions.numbers import parse_integer_text, parse_price_text
from tapeline.functions.times import parse_date_text, parse_event_time
from tapeline.operators.corrections import EVENT, version_order
from tapeline.operators.series import previous_values
from tapeline.schema import INGESTED_COLUMNS, PRICE, VALUES

MALFORMED_JSON = "malformed_json"
UNKNOWN_TYPE = "unknown_type"
BAD_FIELD = "bad_field"


def _common_event(parsed: DataFrame, reason: Column) -> DataFrame:
    """Project parsed pieces to the landing schema; bad rows keep only the line.

    ``parsed`` carries one column per parsed piece, each computed once in an
    earlier projection, so the many references below stay cheap. The pieces pass
    through a generator: a reader's filter on them is not pushed below it, where it
    would parse the line again for every reference. Filters on the line's own
    columns, such as its delivery time, still apply before parsing.
    """
    pieces = F.struct(*[c for c in parsed.columns if c not in _LINE])
    staged = parsed.select(*_LINE, F.inline(F.array(pieces))).withColumn("reject_reason", reason)
    good = F.col("reject_reason").isNull()
    is_t = good & (F.col("rec_type") == "T")
    is_q = good & (F.col("rec_type") == "Q")
    return staged.select(
        F.col("file_path"),
        F.col("line_no"),
        F.when(good, F.col("rec_type")).otherwise(F.lit("B")).alias("partition"),
        *[F.when(good, F.col(c)).alias(c) for c in ("trade_dt", "rec_type", "symbol", "event_tm", "event_seq_nb", "exchange")],
        F.when(is_t, F.col("_price")).cast(PRICE).alias("trade_price"),
        F.when(is_t, F.col("_size")).cast("int").alias("trade_size"),
        F.when(is_q, F.col("_price")).cast(PRICE).alias("bid_price"),
        F.when(is_q, F.col("_size")).cast("int").alias("bid_size"),
        F.when(is_q, F.col("_ask_price")).cast(PRICE).alias("ask_price"),
        F.when(is_q, F.col("_ask_size")).cast("int").alias("ask_size"),
        F.col("file_modified").alias("arrival_tm"),
        F.when(~good, F.col("line")).alias("raw_line"),
        F.col("reject_reason"),
    ).select(INGESTED_COLUMNS)


def _reason(prefix: Column | None = None) -> Column:
    known = F.col("rec_type").isin("T", "Q")
    needed = (
        F.col("trade_dt").isNotNull() & F.col("event_tm").isNotNull() & F.col("event_seq_nb").isNotNull()
        & F.col("symbol").isNotNull() & F.col("exchange").isNotNull()
        & F.col("_price").isNotNull() & F.col("_size").isNotNull()
    )
    quote_sides = (F.col("rec_type") == "T") | (F.col("_ask_price").isNotNull() & F.col("_ask_size").isNotNull())
    checks = F.when(~known | F.col("rec_type").isNull(), F.lit(UNKNOWN_TYPE)).when(
        ~(needed & quote_sides), F.lit(BAD_FIELD)
    )
    return checks if prefix is None else F.when(prefix, F.lit(MALFORMED_JSON)).otherwise(checks)


_LINE = ["file_path", "line_no", "line", "file_modified"]


def ingest_csv(lines: DataFrame) -> DataFrame:
    """Parse NYSE CSV lines (``file_path, line_no, line, file_modified``) to common events.

    Trades have 9 fields and quotes 11: send time, type, symbol, event time,
    sequence number, exchange, price or bid, size or bid size, ask, ask size,
    after a leading field that is not read. The trade date is the send time's
    date. Extra trailing fields are ignored.
    """
    split = lines.select(*_LINE, split_fields(F.col("line")).alias("_f"))
    fields = split.select(*_LINE, *[field(F.col("_f"), i).alias(f"_{i}") for i in range(1, 11)])
    parsed = fields.select(
        *_LINE,
        F.col("_2").alias("rec_type"),
        F.to_date(parse_event_time(F.col("_1"))).alias("trade_dt"),
        F.col("_3").alias("symbol"),
        parse_event_time(F.col("_4")).alias("event_tm"),
        parse_integer_text(F.col("_5"), "bigint").alias("event_seq_nb"),
        F.col("_6").alias("exchange"),
        parse_price_text(F.col("_7")).alias("_price"),
        parse_integer_text(F.col("_8"), "int").alias("_size"),
        parse_price_text(F.col("_9")).alias("_ask_price"),
        parse_integer_text(F.col("_10"), "int").alias("_ask_size"),
    )
    return _common_event(parsed, _reason())


def ingest_json(lines: DataFrame) -> DataFrame:
    """Parse NASDAQ JSON lines to common events.

    Keys are renamed to the common event (``event_type`` -> ``rec_type``,
    ``price``/``size`` -> trade columns, ``bid_pr``/``ask_pr`` -> quote columns).
    A line that is not one JSON object is ``malformed_json``; a type other than
    ``T`` or ``Q`` is ``unknown_type``; any missing or invalid required key is
    ``bad_field``.
    """
    keys = ["event_type", "trade_dt", "symbol", "event_tm", "event_seq_nb", "exchange",
            "price", "size", "bid_pr", "bid_size", "ask_pr", "ask_size"]
    docs = lines.select(*_LINE, parse_json_object(F.col("line"), keys).alias("_doc"))
    # Each key is looked up in the document once; the typed readings below
    # work on these small values.
    values = docs.select(
        *_LINE, F.col("_doc").isNull().alias("_malformed"), *[json_key(F.col("_doc"), k).alias(k) for k in keys]
    )
    typed = values.select(
        *_LINE,
        "_malformed",
        json_string(F.col("event_type")).alias("rec_type"),
        parse_date_text(json_string(F.col("trade_dt"))).alias("trade_dt"),
        json_string(F.col("symbol")).alias("symbol"),
        parse_event_time(json_string(F.col("event_tm"))).alias("event_tm"),
        json_integer(F.col("event_seq_nb"), "bigint").alias("event_seq_nb"),
        json_string(F.col("exchange")).alias("exchange"),
        json_price(F.col("price")).alias("_t_price"),
        json_integer(F.col("size"), "int").alias("_t_size"),
        json_price(F.col("bid_pr")).alias("_b_price"),
        json_integer(F.col("bid_size"), "int").alias("_b_size"),
        json_price(F.col("ask_pr")).alias("_ask_price"),
        json_integer(F.col("ask_size"), "int").alias("_ask_size"),
    )
    is_t = F.col("rec_type") == "T"
    parsed = typed.select(
        "*",
        F.when(is_t, F.col("_t_price")).otherwise(F.col("_b_price")).alias("_price"),
        F.when(is_t, F.col("_t_size")).otherwise(F.col("_b_size")).alias("_size"),
    )
    return _common_event(parsed, _reason(F.col("_malformed")))


def normalize_feeds(csv_lines: DataFrame, json_lines: DataFrame) -> DataFrame:
    """Both feeds in the one landing schema, every line exactly once."""
    return ingest_csv(csv_lines).select(INGESTED_COLUMNS).unionByName(
        ingest_json(json_lines).select(INGESTED_COLUMNS)
    )


def quarantine_bad_records(events: DataFrame) -> DataFrame:
    """The ``B`` rows of ingested events."""
    return events.where(F.col("partition") == "B")


def bad_lines(events: DataFrame, feed: Column) -> DataFrame:
    """Quarantined lines with their feed, exactly as stored, and the reason."""
    return quarantine_bad_records(events).select(
        feed.alias("feed"), "file_path", "line_no", "raw_line", "reject_reason", "arrival_tm"
    )


def ingest_reconciliation(events: DataFrame) -> DataFrame:
    """Per file: lines in, and the T, Q and B rows out; lines = trades + quotes + bad."""
    return events.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("partition") == "T", 1)).alias("trades"),
        F.count(F.when(F.col("partition") == "Q", 1)).alias("quotes"),
        F.count(F.when(F.col("partition") == "B", 1)).alias("bad"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        F.max("arrival_tm").alias("arrival_tm"),
    )


def bad_line_counts(events: DataFrame) -> DataFrame:
    """Bad lines per feed, delivery date and reason, with files and share of all lines.

    Lines are read once: all later steps work on their counts per file and reason.
    """
    tagged = events.select(
        F.col("feed"),
        F.to_date("arrival_tm").alias("delivery_dt"),
        F.col("reject_reason"),
        F.col("file_path"),
        (F.col("partition") == "B").alias("is_bad"),
    )
    reason = ["feed", "delivery_dt", "is_bad", "reject_reason"]
    counts = (
        tagged.groupBy(*reason, "file_path").agg(F.count(F.lit(1)).alias("lines"))
        .groupBy(*reason).agg(F.sum("lines").alias("bad_lines"), F.count("file_path").alias("files"))
    )
    delivered = Window.partitionBy("feed", "delivery_dt")
    return counts.withColumn("all_lines", F.sum("bad_lines").over(delivered)).where("is_bad").select(
        "feed", "delivery_dt", "reject_reason", "bad_lines", "files",
        (F.col("bad_lines") / F.col("all_lines")).cast("double").alias("share"),
    )


def trace_corrected_events(events: DataFrame) -> DataFrame:
    """The latest version of each parsed event with the feed line that supplied it.

    Of lines with the same values and arrival the first by path and line counts.
    ``first_file_path`` and ``first_line_no`` name the line that first delivered the
    event; ``lines`` counts all that carried it.
    """
    line = F.struct("file_path", "line_no")
    versions = events.where(F.col("partition").isin("T", "Q")).groupBy(*EVENT, *VALUES, "arrival_tm").agg(
        F.min(line).alias("line"), F.count(F.lit(1)).alias("lines")
    )
    found = versions.groupBy(*EVENT).agg(
        F.max_by(F.struct(*VALUES, "arrival_tm", "line"), version_order(F.col("arrival_tm"))).alias("last"),
        F.min(F.struct("arrival_tm", "line")).alias("first"),
        F.sum("lines").alias("lines"),
    )
    return found.select(
        *EVENT, *[F.col("last")[c].alias(c) for c in VALUES], "last.arrival_tm", "last.line.file_path", "last.line.line_no",
        F.col("first.line.file_path").alias("first_file_path"), F.col("first.line.line_no").alias("first_line_no"), "lines",
    )


#: Sequence numbers that one task puts in order, of an exchange that numbers without large leaps.
SEQUENCE_SLICE = 1 << 16


def feed_sequence_gaps(events: DataFrame) -> DataFrame:
    """Runs of sequence numbers that no event of an exchange has, between those that do.

    ``before_tm`` and ``after_tm`` are the times of the events next to the gap. An
    exchange's numbers are put in order in slices, so none of them fills a task.
    """
    numbers = events.where(F.col("partition").isin("T", "Q")).groupBy("exchange", "event_seq_nb").agg(
        F.min("event_tm").alias("first_tm"), F.max("event_tm").alias("last_tm")
    )
    part = F.floor(F.col("event_seq_nb") / F.lit(SEQUENCE_SLICE)).cast("long")
    known = previous_values(
        numbers, ["exchange"], ["event_seq_nb"], ["event_seq_nb", "last_tm"], ["before_nb", "before_tm"], slice_by=part
    )
    skipped = F.col("event_seq_nb").cast("decimal(20,0)") - F.col("before_nb").cast("decimal(20,0)") - 1
    return known.select("*", skipped.cast("decimal(20,0)").alias("missing")).where("missing > 0").select(
        "exchange", (F.col("before_nb") + 1).alias("first_missing"), (F.col("event_seq_nb") - 1).alias("last_missing"),
        "missing", "before_tm", F.col("first_tm").alias("after_tm"),
    )
