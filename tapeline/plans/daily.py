"""Tracked daily runs: each stage records its success or failure in the run history."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tapeline.operators import analytics as A
from tapeline.operators import closes as C
from tapeline.operators import corrections as K
from tapeline.operators import history as H
from tapeline.plans import eod, ingest, market
from tapeline.plans.history import record_status, status_events
from tapeline.schema import ENRICHED
from tapeline.sources.tables import dates_in, new_location, path_exists, read_stored, write_by_date


@contextmanager
def tracked(spark: SparkSession, history: str, job_name: str):
    """Record ``success`` when the block completes and ``failed`` when it raises."""
    try:
        yield
    except BaseException:
        record_status(spark, history, job_name, "failed")
        raise
    record_status(spark, history, job_name, "success")


def seed_history(spark: SparkSession, root: str, history: str) -> None:
    """Start a run history from the logged status events, once."""
    if not path_exists(spark, history):
        H.history_rows(status_events(spark, root)).write.mode("append").parquet(history)


def tracked_analytical_run(
    spark: SparkSession, root: str, day=None, history: str | None = None, out: str | None = None
) -> DataFrame:
    """Enrich quotes for one processing date and log the outcome as ``analytical_etl``.

    Existing history rows are left as they are; one row is appended, with
    status ``failed`` if the run raised (the error is re-raised).
    """
    history = history or new_location(spark, "run_history")
    seed_history(spark, root, history)
    with tracked(spark, history, "analytical_etl"):
        result = market.enrich_quotes_for_day(spark, root, day, out)
    return result


def daily_market_run(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """One day's entry point: feed lines -> landing -> end of day -> enriched quotes.

    Writes the landing store (bad lines quarantined), the corrected trades
    and quotes by date, and the enriched quotes by date, under ``work``; each
    stage appends its status to ``<work>/run_history``. Bad lines never stop
    the run.
    """
    work = work or new_location(spark, "daily_market_run")
    landing, store, out, history = (f"{work}/{p}" for p in ("landing", "eod", "enriched", "run_history"))
    with tracked(spark, history, "ingest_feeds"):
        ingest.ingest_batches(ingest.ingested_tables(spark, root), landing)
    with tracked(spark, history, "eod_load"):
        landed = ingest.landed_market_events(ingest.read_landing(spark, landing))
        eod.eod_load(landed, store)
    with tracked(spark, history, "analytical_etl"):
        corrected = eod.read_corrected(spark, store)
        trades, quotes = K.latest_trades(corrected), K.latest_quotes(corrected)
        days = C.sessions(corrected)
        write_by_date(A.enrich_quotes(trades, quotes, days), out, dates_in(days))
    return read_stored(spark, out, ENRICHED)


def eod_load(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """End of day over ``market_events``: corrected trades and quotes stored by date."""
    store = store or new_location(spark, "eod")
    return eod.eod_load(market.events(spark, root), store)


def rerun_eod_day(spark: SparkSession, root: str, day, store: str) -> DataFrame:
    """Redo end of day for ``day`` into an existing store; other dates are untouched."""
    return eod.rerun_eod_day(market.events(spark, root), store, A.as_date(day))
