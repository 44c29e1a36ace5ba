"""Run history: dated job ids, append-only status rows, latest status per job.

Status rows are kept as an append-only table; the latest status of a job is
the row with the greatest ``updated_tm``, ties broken by the log sequence
``seq``, whatever order rows were logged in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.times import digits


def latest_first() -> Column:
    """Order of status rows: time, then log sequence."""
    return F.struct("updated_tm", "seq")


def job_id(job_name: Column, updated_tm: Column) -> Column:
    """Job name followed directly by the status time's date as ``yyyyMMdd``."""
    return F.concat(job_name, digits(updated_tm, 8))


def history_rows(status_events: DataFrame) -> DataFrame:
    """Status events as run-history rows: ``seq, job_id, status, updated_tm``."""
    return status_events.select(
        "seq", job_id(F.col("job_name"), F.col("updated_tm")).alias("job_id"), "status", "updated_tm"
    )


def latest_job_status(history: DataFrame) -> DataFrame:
    """Latest status and its time for every job id, with the number of rows logged."""
    latest = history.groupBy("job_id").agg(
        F.max_by(F.struct("status", "updated_tm"), latest_first()).alias("_last"),
        F.count(F.lit(1)).alias("events"),
    )
    return latest.select("job_id", "_last.status", "_last.updated_tm", "events")


def job_status_lookup(history: DataFrame, wanted: Column | str) -> DataFrame:
    """The latest status of one job id (exact match); no row when it never occurs.

    The filter is on the grouping key, so it is applied before the aggregate.
    """
    return latest_job_status(history.where(F.col("job_id") == wanted))


def job_failure_summary(status_events: DataFrame) -> DataFrame:
    """Per job name and run date: rows, failures, successes, final status, first and last time."""
    return status_events.groupBy("job_name", F.to_date("updated_tm").alias("run_dt")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("failures"),
        F.count(F.when(F.col("status") == "success", 1)).alias("successes"),
        F.max_by("status", latest_first()).alias("final_status"),
        F.min("updated_tm").alias("first_tm"),
        F.max("updated_tm").alias("last_tm"),
    )


def jobs_without_success(status_events: DataFrame) -> DataFrame:
    """Job ids whose latest status is ``failed``, with that row's message, to rerun them."""
    rows = status_events.select(
        job_id(F.col("job_name"), F.col("updated_tm")).alias("job_id"), "status", "updated_tm", "seq", "message"
    )
    latest = rows.groupBy("job_id").agg(
        F.max_by(F.struct("status", "updated_tm", "message"), latest_first()).alias("_last"),
        F.count(F.lit(1)).alias("events"),
    )
    return latest.where(F.col("_last.status") == "failed").select(
        "job_id", "_last.updated_tm", "events", F.col("_last.message").alias("last_message")
    )


# Jobs by stage: each stage reads the results of the one before it. Reports of single
# symbols (``report_<symbol>``) belong to the last stage.
STAGES = {"ingest_nyse_csv": 1, "ingest_nasdaq_json": 1, "eod_load": 2, "analytical_etl": 3}
REPORT = "report_"


def plan_reruns(status_events: DataFrame) -> DataFrame:
    """For each run date the jobs that must run again, by stage, with the first reason
    that applies: ``not_run``, ``failed``, or ``outdated`` when a job of an earlier stage
    must run or has run since.
    """
    named = F.create_map(*[F.lit(x) for pair in STAGES.items() for x in pair])
    stage = F.coalesce(named[F.col("job_name")], F.when(F.col("job_name").startswith(REPORT), 3))
    last = (
        status_events.withColumn("stage", stage).where(F.col("stage").isNotNull())
        .groupBy(F.to_date("updated_tm").alias("run_dt"), "stage", "job_name")
        .agg(F.max(F.struct("updated_tm", "seq")).alias("at"), F.max_by("status", latest_first()).alias("status"))
    )
    expected = F.explode(F.array(*[F.struct(F.lit(s).alias("stage"), F.lit(j).alias("job_name")) for j, s in STAGES.items()]))
    due = last.select("run_dt").distinct().select("run_dt", expected.alias("job")).select("run_dt", "job.*")
    key = ["run_dt", "stage", "job_name"]
    jobs = due.join(last, key, "full").withColumn(
        "reason", F.when(F.col("at").isNull(), "not_run").when(F.col("status") != "success", "failed")
    )
    of_stage = lambda n, value: F.max(F.when(F.col("stage") == n, value))
    days = jobs.groupBy("run_dt").agg(
        *[of_stage(n, F.col("reason").isNotNull()).alias(f"must_{n}") for n in (1, 2)],
        *[of_stage(n, F.col("at")).alias(f"at_{n}") for n in (1, 2)],
    )
    second = F.col("must_2") | F.col("must_1") | F.coalesce(F.col("at_1") > F.col("at_2"), F.lit(False))
    since = lambda n: F.coalesce(F.col(f"at_{n}") > F.col("at"), F.lit(False))
    outdated = (
        F.when(F.col("stage") == 2, F.col("must_1") | since(1))
        .when(F.col("stage") == 3, F.col("must_1") | second | since(1) | since(2))
    )
    return (
        jobs.join(days, "run_dt")
        .withColumn("reason", F.coalesce("reason", F.when(outdated, "outdated")))
        .where(F.col("reason").isNotNull())
        .select("run_dt", "stage", "job_name", "reason", F.col("at.updated_tm").alias("last_tm"))
    )
