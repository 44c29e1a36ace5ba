"""Run-history jobs against reference SQL, and the tracked run's status rows."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck
from tapeline.plans import daily as D
from tapeline.plans import history as H
from tapeline.plans import history_sql as S
from tapeline.schema import RUN_HISTORY
from tapeline.sources.tables import read_stored

CASES = {
    "latest_job_status": (H.latest_job_status, S.LATEST_JOB_STATUS),
    "job_failure_summary": (H.job_failure_summary, S.JOB_FAILURE_SUMMARY),
    "jobs_without_success": (H.jobs_without_success, S.JOBS_WITHOUT_SUCCESS),
    "job_status_lookup": (H.job_status_lookup, S.JOB_STATUS_LOOKUP),
    "plan_reruns": (H.plan_reruns, S.PLAN_RERUNS),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    root = f"{data_root}/{folder}"
    assert_same_rows(duck(root).execute(sql).df(), job(spark, root).toPandas())


def test_append_is_append_only(spark, data_root, scratch):
    root = f"{data_root}/sf0.01"
    path = str(scratch / "history")
    first = H.append_run_history(spark, root, path).toPandas()
    assert_same_rows(duck(root).execute(S.APPEND_RUN_HISTORY).df(), first)
    both = H.append_run_history(spark, root, path).toPandas()
    assert len(both) == 2 * len(first)


def test_lookup_exact_match_or_no_row(spark, data_root):
    root = f"{data_root}/sf0.01"
    latest = H.latest_job_status(spark, root).toPandas()
    known = latest.iloc[0]["job_id"]
    assert H.job_status_lookup(spark, root, known).count() == 1
    assert H.job_status_lookup(spark, root, known.upper() + " ").count() == 0


def test_tracked_run_appends_one_status(spark, data_root, scratch):
    root = f"{data_root}/sf0.001"
    history = str(scratch / "tracked_history")
    D.tracked_analytical_run(spark, root, history=history, out=str(scratch / "tracked_out"))
    rows = read_stored(spark, history, RUN_HISTORY).toPandas()
    logged = spark.read.parquet(f"{root}/job_status_events.parquet").count()
    assert len(rows) == logged + 1
    added = rows[rows["seq"] == rows["seq"].max()].iloc[0]
    assert added["status"] == "success" and added["job_id"].startswith("analytical_etl")
    with pytest.raises(Exception):
        D.tracked_analytical_run(spark, root, day="not-a-date", history=history)
    failed = read_stored(spark, history, RUN_HISTORY).toPandas()
    assert len(failed) == logged + 2 and failed.sort_values("seq").iloc[-1]["status"] == "failed"
