"""Physical plans: no Python evaluation, no cartesian products, filters and pruning at the scan."""

import pytest

from cirrus.plans import runs

# Queries that only read (the writers are checked by their results elsewhere).
READ_QUERIES = [
    "monthly_trends_from_observations", "latest_weather", "current_tiles", "last_updated", "daily_history",
    "trends_listing", "upcoming_forecast", "forecast_by_day", "default_cities", "latest_trends",
    "variance_ranking", "city_summary", "condition_distribution", "distinct_cities", "temperature_band",
    "layer_counts", "stage_status", "data_freshness", "quarantine_payloads", "accept_responses",
    "source_current", "source_forecast", "tracked_city_queries", "source_catalogue", "source_climate",
    "source_daily_summaries", "truncated_responses", "response_error_summary", "weather_at_points",
    "air_pollution_at_points", "geocode_cities", "city_freshness", "forecast_accuracy", "forecast_revisions",
    "forecast_daily_outlook", "temperature_anomalies", "weather_correlations", "data_quality_checks",
    "observation_gaps", "late_arrivals", "duplicate_readings", "approx_temperature_quantiles",
    "approx_active_cities", "moving_average_temperature", "extreme_event_runs", "temperature_trend_slope",
    "climate_normals", "precipitation_patterns", "station_coverage", "climate_extremes",
    "station_daily_pivot", "flatten_current", "explode_forecast", "explode_climate", "city_baseline",
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_QUERIES)
def test_read_queries_stay_in_the_jvm_without_cartesian_products(spark, sf001, name):
    text = plan_text(getattr(runs, name)(spark, sf001))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_trend_plan_pushes_the_window_and_prunes_columns(spark, sf001):
    df = runs.monthly_trends_from_observations(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(dt), GreaterThanOrEqual(dt," in text
    scans = [line for line in text.splitlines() if "weather_current" in line and "ReadSchema" in line]
    assert scans and all("raw_json" not in s for s in scans)


def test_version_resolution_does_not_read_unused_columns(spark, sf001):
    text = plan_text(runs.data_quality_checks(spark, sf001))
    assert "raw_json" not in text.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("name", READ_QUERIES)
def test_read_queries_run_on_nulls_and_repeated_keys(spark, data_root, name):
    df = getattr(runs, name)(spark, f"{data_root}/odd")
    assert df.count() >= 0
