"""Physical plan checks: native expressions only, no pairing joins, pushdown, sliced windows."""

from __future__ import annotations

import pytest

from tapeline.operators import analytics as A
from tapeline.plans import ingest as P
from tapeline.plans import market as M
from tapeline.plans.refresh import refresh_enriched_quotes


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize(
    "job", [P.ingest_csv_feed, P.ingest_json_feed, M.enriched, M.best_bid_offer, M.trade_prevailing_quote,
            M.last_known_close, M.resend_report, M.landing_validation],
)
def test_no_python_or_pairing_joins(spark, root, job):
    text = plan(job(spark, root))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_day_filter_reaches_the_scan(spark, root):
    day = M.latest_session(spark, root)
    text = plan(M.select_trades_for_day(spark, root, day))
    assert "PushedFilters: [IsNotNull(partition), IsNotNull(trade_dt), EqualTo(partition,T), EqualTo(trade_dt," in text
    assert "ReadSchema: struct<partition:string,trade_dt:date,symbol:string,event_tm:timestamp_ntz," in text
    assert "bid_price" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_series_windows_are_cut_into_slices(spark, root):
    text = plan(A.trade_moving_avg(M.corrected_trades(spark, root)))
    windows = [line for line in text.splitlines() if "Window [" in line]
    assert windows and all("_slice" in line for line in windows if "_at" in line)


def test_corrections_reduce_with_aggregates_not_windows(spark, root):
    text = plan(M.latest_trade_versions(spark, root))
    assert "Aggregate" in text and "Window" not in text


def _enrichment_inputs(monkeypatch) -> list[str]:
    """The plans of trades, quotes and closes that each enrichment is given from now on."""
    plans, enrich = [], A.enrich_quotes

    def noted(trades, quotes, days, closes):
        plans.append([plan(frame) for frame in (trades, quotes, closes)])
        return enrich(trades, quotes, days, closes=closes)

    monkeypatch.setattr(A, "enrich_quotes", noted)
    return plans


def _reads_only(text: str, kind: str) -> bool:
    filters = text.split("PartitionFilters: [")[1].split("PushedFilters")[0]
    return "rec_type" in filters and f"= {kind})" in filters


def test_refresh_reads_trades_and_quotes_apart_and_finds_closes_once(spark, root, tmp_path, monkeypatch):
    plans = _enrichment_inputs(monkeypatch)
    refresh_enriched_quotes(M.events(spark, root), str(tmp_path / "enriched"))
    ((trades, quotes, closes),) = plans
    assert _reads_only(trades, "T") and _reads_only(quotes, "Q")
    assert "Aggregate" not in closes


def test_backfill_reads_trades_and_quotes_apart(spark, root, tmp_path, monkeypatch):
    plans = _enrichment_inputs(monkeypatch)
    M.backfill_enriched_quotes(spark, root, str(tmp_path / "enriched"), stop_after=2)
    assert len(plans) == 2
    assert all(_reads_only(trades, "T") and _reads_only(quotes, "Q") for trades, quotes, _ in plans)
    assert _reads_only(plans[1][2], "T")  # the first date has no session before it
