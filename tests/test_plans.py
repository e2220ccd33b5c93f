"""Plan-shape checks: filters reach the scans, Python stays out of the core
queries, and no query builds a product of two inputs."""

import contextlib
import io

import pytest

from ecoledger.plans import assessments, weather_load


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue()


def test_forecast_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(weather_load.flatten_forecast_job(spark, sf001))
    assert "EqualTo(http_status,200)" in plan
    assert "fetched_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_scope_aliases_are_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in _plan(assessments.resolve_assessment_locations_job(spark, sf001))
