import math
from collections import defaultdict
from datetime import datetime, timedelta
from statistics import correlation, fmean

import pytest

from panelcast.models.trees import load_model
from panelcast.plans import weekly_features, weekly_forecast
from panelcast.plans.incidents import CELL_KEYS
from panelcast.sources.schemas import INCIDENTS, SERVICE_REQUESTS
from tests import samples
from tests.comparing import (
    run_named_statement,
    read_output_lines,
    collect_sorted_tuples,
)
from tests.samples import incident

FIRST_MONDAY = datetime(2019, 1, 7)


def cell(row) -> tuple:
    return tuple(row[name] for name in CELL_KEYS)


@pytest.fixture(scope="module")
def features(generated_dir) -> list[dict]:
    return run_named_statement(generated_dir, "weekly_forecast_features")


@pytest.fixture
def short_series(spark):
    """Return incidents and requests for 12 weeks, with weekly incident counts from 1 to 12.

    The series skips one calendar week, and the ninth observed week has no requests.
    """
    mondays = [FIRST_MONDAY + timedelta(weeks=week) for week in range(13) if week != 4]
    incidents = [
        incident(100 * row_num + i, monday)
        for row_num, monday in enumerate(mondays, 1)
        for i in range(row_num)
    ]
    requests = [
        samples.request("V-1", monday)
        for row_num, monday in enumerate(mondays, 1)
        if row_num != 9
    ]
    return samples.make_df(spark, INCIDENTS, incidents), samples.make_df(
        spark, SERVICE_REQUESTS, requests
    )


def test_week_without_requests_is_dropped_but_included_in_lags(short_series):
    features_df = weekly_features.build_forecast_features(*short_series)
    assert collect_sorted_tuples(
        features_df, "incident_cnt", "lag1", "lag8", "next_count"
    ) == [(10, 9, 2, 11), (11, 10, 3, 12)]


def test_vectors_use_only_unseen_category_slots_when_no_category_is_known(short_series):
    vectors = weekly_features.encode_feature_vectors(
        weekly_features.build_forecast_features(*short_series)
    )
    assert (
        collect_sorted_tuples(vectors, "vector_size", "slots")
        == [(13, list(range(13)))] * 2
    )


def test_weekly_counts_use_calendar_year_unless_iso_year_is_enabled(spark):
    days = [datetime(2018, 1, 1), datetime(2018, 12, 31), datetime(2016, 1, 1)]
    requests = samples.make_df(
        spark, SERVICE_REQUESTS, [samples.request("V-1", day) for day in days]
    )
    incidents = samples.make_df(
        spark,
        INCIDENTS,
        [incident(incident_id, day) for incident_id, day in enumerate(days)],
    )
    calendar_counts = [(2016, 53, 1), (2018, 1, 2)]
    iso_counts = [(2015, 53, 1), (2018, 1, 1), (2019, 1, 1)]
    for iso_year, expected in ((False, calendar_counts), (True, iso_counts)):
        assert (
            collect_sorted_tuples(
                weekly_features.count_requests_by_year_week(requests, iso_year)
            )
            == expected
        )
        assert (
            collect_sorted_tuples(
                weekly_features.count_incidents_by_cell(incidents, iso_year),
                "year",
                "week",
                "incident_cnt",
            )
            == expected
        )


def test_holdout_split_covers_all_rows_and_keeps_test_ratio_per_year_and_segment(
    spark, generated_dir, features
):
    rows = weekly_features.weekly_holdout_split(spark, generated_dir).collect()
    assert sorted(map(cell, rows)) == sorted(map(cell, features))
    splits_by_group = defaultdict(list)
    for row in rows:
        for group in ("all", row.year, row.violent):
            splits_by_group[group].append(row.side)
    for splits in splits_by_group.values():
        assert splits.count("test") + splits.count("train") == len(splits)
        assert splits.count("test") == pytest.approx(
            len(splits) / 4, abs=2 * math.sqrt(len(splits))
        )


def test_random_forest_outperforms_mean_baseline_on_holdout(
    spark, generated_dir, features
):
    metrics = {
        row.segment: row
        for row in weekly_forecast.weekly_forecast_evaluation(
            spark, generated_dir
        ).collect()
    }
    expected_counts = {
        "all": len(features),
        "violent": sum(row["violent"] for row in features),
    }
    assert {
        segment: row.total_rows for segment, row in metrics.items()
    } == expected_counts
    for row in metrics.values():
        assert row.test_rows == pytest.approx(
            row.total_rows / 4, abs=math.sqrt(3 * row.total_rows)
        )
    assert metrics["all"].mse < metrics["all"].baseline_mse


def test_evaluation_reads_csv_exports_and_writes_text_report(spark, tmp_path):
    mondays = [FIRST_MONDAY + timedelta(weeks=week) for week in range(40)]
    incidents = [
        incident(incident_id, monday) for incident_id, monday in enumerate(mondays)
    ]
    incidents_path = samples.write_export(
        tmp_path / "incidents.csv", INCIDENTS, incidents, samples.EXPORT_HEADER
    )
    requests = [samples.request("V-1", monday) for monday in mondays]
    requests_path = samples.write_export(
        tmp_path / "requests.csv", SERVICE_REQUESTS, requests
    )
    metrics = weekly_forecast.evaluate_weekly_forecast(
        spark, incidents_path, requests_path, str(tmp_path)
    )
    assert collect_sorted_tuples(metrics, "segment", "total_rows", "mse") == [
        ("all", 31, 0.0),
        ("violent", 0, None),
    ]
    overall_line, violent_line = read_output_lines(tmp_path / "forecast_errors")
    assert overall_line.startswith("Mean squared error for all incidents: 0.0")
    assert violent_line.startswith(
        "Mean squared error for violent incidents: undefined"
    )


def test_yearly_backtest_trains_on_prior_years_only(spark, generated_dir, features):
    rows = weekly_forecast.weekly_forecast_yearly_backtest(
        spark, generated_dir
    ).collect()
    assert sorted(map(cell, rows)) == sorted(
        cell(row) for row in features if 2014 <= row["year"] <= 2018
    )
    for year in range(2014, 2019):
        train_labels = [row["next_count"] for row in features if row["year"] < year]
        test_rows = [row for row in rows if row.year == year]
        assert [row.baseline for row in test_rows] == pytest.approx(
            [fmean(train_labels)] * len(test_rows)
        )
        predictions = [row.prediction for row in test_rows]
        assert (
            min(train_labels)
            <= min(predictions)
            <= max(predictions)
            <= max(train_labels)
        )
    mse = {
        name: fmean((row.next_count - row[name]) ** 2 for row in rows)
        for name in ("prediction", "baseline")
    }
    assert mse["prediction"] < mse["baseline"]


def test_ablations_use_same_split_and_report_mse_relative_to_full_model(
    spark, generated_dir, features
):
    train_labels = [row["next_count"] for row in features if row["year"] <= 2016]
    test_labels = [row["next_count"] for row in features if row["year"] > 2016]
    train_mean = fmean(train_labels)
    expected = (
        len(train_labels),
        len(test_labels),
        pytest.approx(fmean((label - train_mean) ** 2 for label in test_labels)),
    )
    metrics = {
        row.variant: row
        for row in weekly_forecast.weekly_covariate_ablation(
            spark, generated_dir
        ).collect()
    }
    assert set(metrics) == {"full", "no_requests", "no_history", "no_categories"}
    assert metrics["full"].mse < metrics["full"].baseline_mse
    for row in metrics.values():
        assert (row.train_rows, row.test_rows, row.baseline_mse) == expected
        assert row.mse_ratio == pytest.approx(row.mse / metrics["full"].mse)


@pytest.mark.parametrize("data", ["generated_dir", "awkward_dir"])
def test_saved_model_forecasts_every_series_with_sufficient_history(
    spark, request, tmp_path, data
):
    data_dir = request.getfixturevalue(data)
    series = defaultdict(list)
    for row in sorted(run_named_statement(data_dir, "weekly_cells"), key=cell):
        series[row["beat"], row["violent"]].append((*cell(row), row["incident_cnt"]))
    labels = [week[-1] for weeks in series.values() for week in weeks[9:]]

    rows = weekly_forecast.forecast_next_week(
        spark, INCIDENTS.path(data_dir), str(tmp_path)
    ).collect()
    assert sorted(row[:-1] for row in rows) == [
        weeks[-1] for weeks in series.values() if len(weeks) >= 9
    ]
    assert all(min(labels) <= row.forecast <= max(labels) for row in rows)
    assert load_model(str(tmp_path / "model")).stages[-2].getNumTrees == 20
    if data == "generated_dir":
        assert (
            correlation(
                [row.forecast for row in rows], [row.incident_cnt for row in rows]
            )
            > 0
        )


def test_empty_inputs_produce_null_metrics_and_no_forecasts(spark, empty_dir):
    evaluation = weekly_forecast.weekly_forecast_evaluation(spark, empty_dir)
    assert collect_sorted_tuples(evaluation) == [
        ("all", 0, 0, None, None),
        ("violent", 0, 0, None, None),
    ]
    ablation = weekly_forecast.weekly_covariate_ablation(spark, empty_dir)
    assert (
        collect_sorted_tuples(ablation.drop("variant"))
        == [(0, 0, None, None, None)] * 4
    )
    assert weekly_forecast.weekly_forecast_yearly_backtest(spark, empty_dir).isEmpty()
    assert weekly_forecast.next_week_beat_forecast(spark, empty_dir).isEmpty()
