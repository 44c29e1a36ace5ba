"""Run-history jobs: record job status rows and answer status questions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.operators import history as H
from tapeline.schema import RUN_HISTORY
from tapeline.sources.tables import new_location, path_exists, read_stored, read_table


def status_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "job_status_events")


def append_run_history(spark: SparkSession, root: str, history: str | None = None) -> DataFrame:
    """Append every status event, with its dated job id, to the run-history table.

    Earlier rows are never rewritten. With no ``history`` location, a fresh
    table is written and returned.
    """
    history = history or new_location(spark, "run_history")
    H.history_rows(status_events(spark, root)).write.mode("append").parquet(history)
    return read_stored(spark, history, RUN_HISTORY)


def record_status(spark: SparkSession, history: str, job_name: str, status: str, when: dt.datetime | None = None) -> None:
    """Append one status row for ``job_name`` (``success`` or ``failed``) at ``when``.

    Its sequence number follows the largest one already logged.
    """
    when = when or dt.datetime.now().replace(microsecond=0)
    last = 0
    if path_exists(spark, history):
        last = read_stored(spark, history, RUN_HISTORY).agg(F.max("seq")).first()[0] or 0
    row = spark.createDataFrame([(last + 1, job_name, status, when)], "seq long, job_name string, status string, updated_tm timestamp_ntz")
    H.history_rows(row).write.mode("append").parquet(history)


def latest_job_status(spark: SparkSession, root: str) -> DataFrame:
    return H.latest_job_status(H.history_rows(status_events(spark, root)))


def job_status_lookup(spark: SparkSession, root: str, job_id: str | None = None) -> DataFrame:
    """Latest status of one job id. With none given, the job of the most recently logged row."""
    history = H.history_rows(status_events(spark, root))
    if job_id is None:
        job_id = history.orderBy(F.desc("seq")).select("job_id").first()[0]
    return H.job_status_lookup(history, F.lit(job_id))


def job_failure_summary(spark: SparkSession, root: str) -> DataFrame:
    return H.job_failure_summary(status_events(spark, root))


def jobs_without_success(spark: SparkSession, root: str) -> DataFrame:
    return H.jobs_without_success(status_events(spark, root))


def plan_reruns(spark: SparkSession, root: str) -> DataFrame:
    return H.plan_reruns(status_events(spark, root))
