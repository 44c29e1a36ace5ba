"""Reference SQL (DuckDB dialect) for the run-history jobs, used by the tests."""

_HISTORY = """
history AS (
  SELECT seq, job_name || strftime(updated_tm, '%Y%m%d') AS job_id, status, updated_tm, message
  FROM job_status_events
)
"""

APPEND_RUN_HISTORY = "WITH " + _HISTORY + " SELECT seq, job_id, status, updated_tm FROM history"

LATEST_JOB_STATUS = "WITH " + _HISTORY + """
SELECT job_id, arg_max(status, (updated_tm, seq)) AS status, max(updated_tm) AS updated_tm, count(*) AS events
FROM history GROUP BY job_id
"""

JOB_FAILURE_SUMMARY = """
SELECT job_name, CAST(updated_tm AS DATE) AS run_dt, count(*) AS events,
       count(*) FILTER (WHERE status = 'failed') AS failures,
       count(*) FILTER (WHERE status = 'success') AS successes,
       arg_max(status, (updated_tm, seq)) AS final_status,
       min(updated_tm) AS first_tm, max(updated_tm) AS last_tm
FROM job_status_events GROUP BY ALL
"""

JOBS_WITHOUT_SUCCESS = "WITH " + _HISTORY + """
SELECT job_id, updated_tm, events, last_message FROM (
  SELECT job_id, arg_max(status, (updated_tm, seq)) AS status, max(updated_tm) AS updated_tm,
         count(*) AS events, arg_max({'m': message}, (updated_tm, seq)).m AS last_message
  FROM history GROUP BY job_id
) WHERE status = 'failed'
"""

JOB_STATUS_LOOKUP = "WITH " + _HISTORY + """
SELECT job_id, arg_max(status, (updated_tm, seq)) AS status, max(updated_tm) AS updated_tm, count(*) AS events
FROM history
WHERE job_id = (SELECT job_id FROM history ORDER BY seq DESC LIMIT 1)
GROUP BY job_id
"""

PLAN_RERUNS = """
WITH last AS (
  SELECT CAST(updated_tm AS DATE) AS run_dt, job_name, updated_tm, seq, status FROM job_status_events
  WHERE job_name IN ('ingest_nyse_csv', 'ingest_nasdaq_json', 'eod_load', 'analytical_etl') OR starts_with(job_name, 'report_')
  QUALIFY row_number() OVER (PARTITION BY CAST(updated_tm AS DATE), job_name ORDER BY updated_tm DESC, seq DESC) = 1
),
names AS (
  SELECT DISTINCT run_dt, unnest(['ingest_nyse_csv', 'ingest_nasdaq_json', 'eod_load', 'analytical_etl']) AS job_name FROM last
  UNION SELECT run_dt, job_name FROM last
),
jobs AS (
  SELECT n.*, CASE WHEN job_name LIKE 'ingest%' THEN 1 WHEN job_name = 'eod_load' THEN 2 ELSE 3 END AS stage,
         updated_tm, seq, CASE WHEN seq IS NULL THEN 'not_run' WHEN status <> 'success' THEN 'failed' END AS reason
  FROM names n LEFT JOIN last USING (run_dt, job_name)
),
second AS (
  SELECT j.* REPLACE (coalesce(reason, CASE WHEN stage = 2 AND EXISTS (
    SELECT 1 FROM jobs b WHERE b.run_dt = j.run_dt AND b.stage = 1
      AND (b.reason IS NOT NULL OR (b.updated_tm, b.seq) > (j.updated_tm, j.seq))) THEN 'outdated' END) AS reason)
  FROM jobs j
),
third AS (
  SELECT j.* REPLACE (coalesce(reason, CASE WHEN stage = 3 AND EXISTS (
    SELECT 1 FROM second b WHERE b.run_dt = j.run_dt AND b.stage < 3
      AND (b.reason IS NOT NULL OR (b.updated_tm, b.seq) > (j.updated_tm, j.seq))) THEN 'outdated' END) AS reason)
  FROM second j
)
SELECT run_dt, stage, job_name, reason, updated_tm AS last_tm FROM third WHERE reason IS NOT NULL
"""
