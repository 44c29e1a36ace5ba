"""Ingest jobs: raw feed lines (``csv_feed``, ``json_feed``) to the landing store.

A delivery batch is all files of one feed delivered at one time; its id is
``<feed>-<yyyyMMddHHmmss of delivery>``. The landing store is partitioned
``batch_id=/partition=/trade_dt=/load=``, so re-ingesting a batch replaces exactly
its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapeline.functions.times import digits
from tapeline.operators import ingest as I
from tapeline.schema import INGESTED, INGESTED_COLUMNS
from tapeline.sources.tables import (
    cut_lineage, new_location, path_exists, read_table, scan_partition, temporary_stages, write_landing,
)

LANDING = T.StructType(INGESTED.fields + [T.StructField("batch_id", T.StringType())])


def feed_lines(spark: SparkSession, root: str, feed: str) -> DataFrame:
    return read_table(spark, root, f"{feed}_feed")


def batch_id(feed, delivered) -> F.Column:
    """Delivery batch id: feed name and delivery time."""
    return F.concat(feed, F.lit("-"), digits(delivered, 14))


def tag_batches(events: DataFrame, feed: str) -> DataFrame:
    return events.select(
        *INGESTED_COLUMNS, F.lit(feed).alias("feed"), batch_id(F.lit(feed), F.col("arrival_tm")).alias("batch_id")
    )


def ingested(csv_lines: DataFrame, json_lines: DataFrame) -> DataFrame:
    """Both feeds parsed, each row tagged with its feed and delivery batch."""
    return tag_batches(I.ingest_csv(csv_lines), "csv").unionByName(tag_batches(I.ingest_json(json_lines), "json"))


def ingested_tables(spark: SparkSession, root: str) -> DataFrame:
    return ingested(feed_lines(spark, root, "csv"), feed_lines(spark, root, "json"))


def deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Feed, delivery time and batch of every feed line of the tables, without parsing any."""
    csv, json = (
        feed_lines(spark, root, feed).select(
            F.lit(feed).alias("feed"), F.col("file_modified").alias("arrival_tm"),
            batch_id(F.lit(feed), F.col("file_modified")).alias("batch_id"),
        )
        for feed in ("csv", "json")
    )
    return csv.unionByName(json)


def read_landing(spark: SparkSession, landing: str) -> DataFrame:
    """The landing store read back: every ingested row with its batch id."""
    return spark.read.schema(LANDING).parquet(landing).select(LANDING.fieldNames())


def delivered_batches(events: DataFrame) -> list[str]:
    """Ids of the delivery batches that tagged events came with; their number follows the deliveries."""
    return [r[0] for r in events.select("batch_id").distinct().collect()]


def ingest_batches(
    events: DataFrame, landing: str, batches: list[str] | None = None, partition: str | None = None
) -> None:
    """Write tagged events to the landing store in place of all that is stored of their batches.

    ``batches`` picks the batches to ingest, all that ``events`` has by default; finding
    them parses the lines once more, unless the store is new and has none to replace.
    With ``partition`` only rows of that type are written and replaced.
    """
    if batches is None:
        batches = delivered_batches(events) if path_exists(events.sparkSession, landing) else []
    else:
        events = events.where(F.col("batch_id").isin(batches))
    if partition:
        events = events.where(F.col("partition") == partition)
    write_landing(events.select(*INGESTED_COLUMNS, "batch_id"), landing, batches, partition=partition)


def ingest_csv_feed(spark: SparkSession, root: str) -> DataFrame:
    return I.ingest_csv(feed_lines(spark, root, "csv")).select(INGESTED_COLUMNS)


def ingest_json_feed(spark: SparkSession, root: str) -> DataFrame:
    return I.ingest_json(feed_lines(spark, root, "json")).select(INGESTED_COLUMNS)


def ingest_feeds(spark: SparkSession, root: str, landing: str | None = None) -> DataFrame:
    """The ingest job: both feeds into the landing store; returns the store read back."""
    landing = landing or new_location(spark, "landing")
    ingest_batches(ingested_tables(spark, root), landing, delivered_batches(deliveries(spark, root)))
    return read_landing(spark, landing).select(INGESTED_COLUMNS)


def quarantine_bad_lines(spark: SparkSession, root: str, landing: str | None = None) -> DataFrame:
    """Write the bad lines to the ``B`` landing folders and list them with feed and reason."""
    landing = landing or new_location(spark, "landing")
    ingest_batches(ingested_tables(spark, root), landing, delivered_batches(deliveries(spark, root)), partition="B")
    bad = scan_partition(spark, landing, "B", LANDING)
    return I.bad_lines(bad, F.split(F.col("batch_id"), "-").getItem(0))


def ingest_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return I.ingest_reconciliation(ingested_tables(spark, root))


def bad_line_summary(spark: SparkSession, root: str) -> DataFrame:
    return I.bad_line_counts(ingested_tables(spark, root))


def trace_corrected_events(spark: SparkSession, root: str) -> DataFrame:
    return I.trace_corrected_events(cut_lineage(ingested_tables(spark, root), "ingested"))


def feed_sequence_gaps(spark: SparkSession, root: str) -> DataFrame:
    return I.feed_sequence_gaps(cut_lineage(ingested_tables(spark, root), "ingested"))


#: The ``load`` folder of rows that were taken out of quarantine; deliveries count from 0.
REPROCESSED = -1


def reprocess_quarantine(spark: SparkSession, landing: str) -> DataFrame:
    """Parse the quarantined lines of the landing store again, after the parser has learnt more.

    Lines that are now valid become trades and quotes of their own batch and leave
    quarantine; the feeds are not read, and rows stored before are not rewritten. New
    rows are stored first. A run stopped before the quarantine is rewritten is made
    good by the next one, which knows lines by file and number. Returns the store.
    """
    line = ["file_path", "line_no"]
    with temporary_stages(spark):
        quarantined = scan_partition(spark, landing, "B", LANDING).select(
            *line, F.col("raw_line").alias("line"), F.col("arrival_tm").alias("file_modified"),
            F.split("batch_id", "-").getItem(0).alias("feed"),
        ).dropDuplicates(line)
        csv, json = (quarantined.where(F.col("feed") == f).drop("feed") for f in ("csv", "json"))
        again = cut_lineage(ingested(csv, json), "parsed-again").select(*INGESTED_COLUMNS, "batch_id")
        valid = again.where(F.col("partition") != "B")
        batches = delivered_batches(valid)
        if batches:
            stored = spark.read.schema(T.StructType([*LANDING.fields, T.StructField("load", T.IntegerType())])).parquet(landing).where(
                (F.col("load") == REPROCESSED) & F.col("batch_id").isin(batches)
            )
            # Lines are known once already; only those freed before can repeat them.
            if not stored.isEmpty():
                valid = cut_lineage(stored.select(valid.columns).unionByName(valid).dropDuplicates(line), "freed")
            write_landing(valid, landing, load=REPROCESSED)
            still_bad = again.where((F.col("partition") == "B") & F.col("batch_id").isin(batches))
            write_landing(still_bad, landing, batches, partition="B")
    return read_landing(spark, landing).select(INGESTED_COLUMNS)


def landed_market_events(landing: DataFrame) -> DataFrame:
    """Trades and quotes of the landing store in the role of ``market_events``."""
    return landing.where(F.col("partition").isin("T", "Q")).select(
        "partition", "trade_dt", "rec_type", "symbol", "event_tm", "event_seq_nb", "exchange",
        "trade_price", "trade_size", "bid_price", "bid_size", "ask_price", "ask_size", "arrival_tm", "batch_id",
    )
