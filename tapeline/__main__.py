"""Run one job from the command line and store its result.

    python -m tapeline <job> <data_folder> <output_folder> [--day YYYY-MM-DD] [--master local[8]]

The data folder holds the input tables as ``<name>.parquet``. The result is
written as Parquet to the output folder (jobs that store their own tables by
date also keep those under the session's checkpoint folder).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tapeline.plans import daily, history, ingest, market

JOBS = {
    "ingest_feeds": ingest.ingest_feeds,
    "quarantine_bad_lines": ingest.quarantine_bad_lines,
    "ingest_reconciliation": ingest.ingest_reconciliation,
    "bad_line_summary": ingest.bad_line_summary,
    "eod_load": daily.eod_load,
    "enrich_quotes": market.enrich_quotes,
    "enrich_quotes_for_day": market.enrich_quotes_for_day,
    "backfill_enriched_quotes": market.backfill_enriched_quotes,
    "daily_market_run": daily.daily_market_run,
    "tracked_analytical_run": daily.tracked_analytical_run,
    "daily_ohlcv": market.daily_ohlcv,
    "daily_vwap": market.daily_vwap,
    "trade_bars_30min": market.trade_bars_30min,
    "correction_audit": market.correction_audit,
    "resend_report": market.resend_report,
    "landing_validation": market.landing_validation,
    "latest_job_status": history.latest_job_status,
    "jobs_without_success": history.jobs_without_success,
}
DAY_JOBS = {"enrich_quotes_for_day", "tracked_analytical_run"}


def main() -> None:
    parser = argparse.ArgumentParser(prog="tapeline", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_folder")
    parser.add_argument("output_folder")
    parser.add_argument("--day", help="processing date for the one-day jobs")
    parser.add_argument("--master", default=None, help="Spark master; the cluster default when omitted")
    args = parser.parse_args()
    builder = SparkSession.builder.appName(f"tapeline-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    job = JOBS[args.job]
    result = job(spark, args.data_folder, args.day) if args.job in DAY_JOBS else job(spark, args.data_folder)
    result.write.mode("overwrite").parquet(args.output_folder)


if __name__ == "__main__":
    main()
