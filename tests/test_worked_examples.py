"""Edge-case tests for each plan, using small synthetic inputs and hand-calculated expected results."""

import math
from datetime import date, datetime, timedelta
from itertools import count

import pytest

from panelcast.models.splits import half_year_folds
from panelcast.plans import (
    audits,
    bar_features,
    eras,
    locations,
    profiles,
    profit_folds,
    targeting,
    trading,
    weekly_calendar,
    weekly_features,
    weekly_forecast,
    yearly,
)
from panelcast.sources.schemas import (
    INCIDENT_UPDATES,
    INCIDENTS,
    SERVICE_REQUESTS,
    TRADE_BARS,
)
from tests.comparing import collect_sorted_tuples
from tests.samples import (
    bar,
    make_df,
    incident,
    request,
    make_df_from_tuples,
    update,
    withdrawal,
)

MONDAY = datetime(2019, 1, 7, 12)
FOLDS_2015 = half_year_folds(range(2015, 2016))

_ids = count(1)


def make_incidents(
    num_rows: int, timestamp: datetime = MONDAY, **overrides
) -> list[dict]:
    return [incident(next(_ids), timestamp, **overrides) for _ in range(num_rows)]


def after(days: int) -> datetime:
    return MONDAY + timedelta(days=days)


def mid_month_date(year: int, month: int = 6) -> datetime:
    return datetime(year, month, 15)


def test_quality_audit_distinguishes_null_from_unparseable_values(spark):
    rows = (
        make_incidents(1)
        + make_incidents(2, beat="UNK", arrest=None)
        + make_incidents(1, beat=None, arrest="pending", occurred_at="01/07/2019")
    )
    issues = collect_sorted_tuples(
        audits.audit_incident_quality(make_df(spark, INCIDENTS, rows)).filter(
            "null_rows + unreadable_rows > 0"
        )
    )
    assert [row[1:] for row in issues] == [
        ("arrest", 4, 2, 1),
        ("beat", 4, 1, 2),
        ("occurred_at", 4, 0, 1),
    ]


def test_duplicate_cases_count_distinct_versions_with_null_safe_equality(spark):
    rows = [
        incident(5, case_number="A", beat=None),
        incident(3, case_number="A", beat=None),
        incident(9, case_number="A"),
    ]
    rows += [
        incident(1, case_number=None),
        incident(2, case_number=None),
        incident(4, case_number="a"),
    ]
    assert collect_sorted_tuples(
        audits.find_duplicate_cases(make_df(spark, INCIDENTS, rows))
    ) == [("A", 3, 3, 2)]


def test_sequence_audit_counts_missing_duplicate_and_conflicting_bars(spark):
    bar_specs = [(0, 1), (1, 1), (1, "1.0"), (10, 2), (10, 3), (20, "NA"), (21, 4)]
    rows = [bar(1, bar_num, profit) for bar_num, profit in bar_specs] + [
        bar(2, 5, 1, side=None),
        bar(None, 1, 1),
    ]
    # Bar 20 has an unparseable profit, so only three of bars 1 to 21 count as present.
    audit_df = audits.audit_bar_sequences(make_df(spark, TRADE_BARS, rows))
    assert collect_sorted_tuples(audit_df) == [
        (1, 7, 6, 21, 18, 1, 2, 1),
        (2, 1, 0, 0, 0, 0, 0, 0),
    ]


def test_counts_week_year_mismatches_by_cause(spark):
    rows = (
        make_incidents(1, datetime(2018, 12, 31))
        + make_incidents(2, datetime(2018, 12, 30))
        + make_incidents(1, mid_month_date(2017), incident_year="2018")
    )
    assert collect_sorted_tuples(
        audits.count_week_year_mismatches(make_df(spark, INCIDENTS, rows))
    ) == [(2018, 4, 1, 1, 0.5)]


def test_change_feed_audit_assigns_one_outcome_per_message(spark):
    feed = [
        update(1, 1, incident(1)),
        update(1, 1, incident(1)),
        update(2, 1, incident(7)),
        withdrawal(3, 1, 8),
    ]
    feed += [withdrawal(0, 2, 1), update(4, 2, incident(2))]
    outcomes_df = audits.audit_change_feed(
        make_df(spark, INCIDENTS, [incident(1), incident(2)]),
        make_df(spark, INCIDENT_UPDATES, feed),
    )
    assert [row[1:] for row in collect_sorted_tuples(outcomes_df)] == [
        (4, 1, 1, 0, 1, 0, 1),
        (2, 0, 0, 1, 0, 1, 0),
    ]


def test_panel_status_reports_first_exclusion_reason(spark):
    rows = [
        row
        for week in (0, 1, 3, 4, 6)
        for row in make_incidents(week + 1, after(7 * week))
    ]
    request_rows = [
        request("A", after(21)),
        request("A", after(27)),
        request("B", after(42)),
    ]
    panel_df = weekly_features.build_panel_with_status(
        make_df(spark, INCIDENTS, rows),
        make_df(spark, SERVICE_REQUESTS, request_rows),
        lags=2,
    )
    assert collect_sorted_tuples(
        panel_df, "week", "incident_cnt", "complaint_cnt", "status"
    ) == [
        (2, 1, None, "short_history"),
        (3, 2, None, "short_history"),
        (5, 4, 2, "usable"),
        (6, 5, None, "no_requests"),
        (8, 7, 1, "no_label"),
    ]


def test_dense_features_zero_fill_missing_weeks_in_both_series(spark):
    rows = (
        make_incidents(2)
        + make_incidents(1, after(14), primary_type="ROBBERY")
        + make_incidents(3, after(21))
    )
    requests_df = make_df(spark, SERVICE_REQUESTS, [request("A", after(20))])
    features_df = weekly_calendar.build_dense_features(
        make_df(spark, INCIDENTS, rows), requests_df, lags=2
    )
    assert collect_sorted_tuples(features_df.drop("beat", "iso_year", "week")) == [
        (0, date(2019, 1, 21), 0, 1, 0, 2, 3),
        (1, date(2019, 1, 21), 1, 1, 0, 0, 0),
    ]


def test_yearly_vectors_sort_beats_numerically_and_include_inactive_beats(spark):
    rows = (
        make_incidents(2, beat="10")
        + make_incidents(1, beat="9")
        + make_incidents(1, mid_month_date(2003), beat="009")
        + make_incidents(1, beat="UNK")
    )
    beats = ["009", "9", "10"]
    vectors_df = yearly.build_yearly_vectors(
        make_df(spark, INCIDENTS, rows), range(2018, 2020)
    )
    assert collect_sorted_tuples(vectors_df) == [
        (2018, beats, [0, 0, 0]),
        (2019, beats, [0, 1, 2]),
    ]


def test_seasonal_index_averages_each_month_over_its_observed_years(spark):
    rows = (
        make_incidents(1, mid_month_date(2018, 1))
        + make_incidents(3, mid_month_date(2019, 1))
        + make_incidents(6, mid_month_date(2019, 2))
    )
    indexes_df = profiles.compute_seasonal_indexes(make_df(spark, INCIDENTS, rows))
    assert collect_sorted_tuples(
        indexes_df, "month", "year_cnt", "avg_count", "seasonal_index"
    ) == [(1, 2, 2, 0.5), (2, 1, 6, 1.5)]


def test_arrest_rates_exclude_unparseable_flags(spark):
    sunday_night = datetime(2019, 1, 6, 0, 30)
    rows = (
        make_incidents(1, arrest=" Y ")
        + make_incidents(1)
        + make_incidents(5, arrest="pending")
        + make_incidents(2, sunday_night)
    )
    rates_df = profiles.compute_arrest_rates(make_df(spark, INCIDENTS, rows))
    assert collect_sorted_tuples(rates_df) == [
        ("THEFT", 1, 0, 2, 0, 0, 0.25),
        ("THEFT", 2, 12, 2, 1, 0.5, 0.25),
    ]


def test_era_shifts_report_chi_square_and_p_value_per_beat(spark):
    counts = {
        ("1", 2010): 3,
        ("1", 2011): 1,
        ("2", 2004): 1,
        ("2", 2017): 3,
        ("2", 2018): 9,
    }
    rows = [
        row
        for (beat, year), num_rows in counts.items()
        for row in make_incidents(num_rows, mid_month_date(year), beat=beat)
    ]
    # Every cell has an expected count of 2. With one degree of freedom, the p-value at x is erfc(sqrt(x / 2)).
    expected_stats = pytest.approx(2), pytest.approx(math.erfc(1))
    assert collect_sorted_tuples(
        eras.compute_era_shifts(make_df(spark, INCIDENTS, rows))
    ) == [
        ("beat", "1", 3, 1, *expected_stats),
        ("beat", "2", 1, 3, *expected_stats),
        ("primary_type", "THEFT", 4, 4, None, None),
    ]


def test_spike_requires_56_days_of_history_and_count_above_three_times_mean(spark):
    cases = {
        "in time": (1, 56, 3),
        "too early": (1, 49, 9),
        "too few": (1, 56, 2),
        "just thrice": (8, 56, 3),
    }
    rows = [
        row
        for beat, (initial_count, days, later_count) in cases.items()
        for row in make_incidents(initial_count, beat=beat)
        + make_incidents(later_count, after(days), beat=beat)
    ]
    assert collect_sorted_tuples(
        weekly_calendar.detect_spikes(make_df(spark, INCIDENTS, rows))
    ) == [("in time", date(2019, 3, 4), 3, 0.125)]


def test_naive_baseline_errors_by_segment(spark):
    schema = "violent int, incident_cnt int, next_count int, " + ", ".join(
        f"lag{n} int" for n in range(1, 9)
    )
    errors_df = weekly_forecast.evaluate_naive_baselines(
        make_df_from_tuples(
            spark, schema, [(0, 1, 2, *[4] * 8), (0, 7, 4, *[3, 5] * 4)]
        )
    )
    expected_populated = [("lag_mean", 2, 2, 0.5), ("last_count", 2, 5, 0.625)]
    expected_empty = [("lag_mean", 0, None, None), ("last_count", 0, None, None)]
    assert [
        row[1:] for row in collect_sorted_tuples(errors_df)
    ] == expected_populated + expected_populated + expected_empty


def test_lead_correlation_detects_requests_leading_incidents_by_one_week(spark):
    request_rows = [
        request("A", after(7 * week))
        for week, num_rows in enumerate([1, 0, 2])
        for _ in range(num_rows)
    ]
    rows = make_incidents(2, after(7)) + make_incidents(4, after(21))
    correlations_df = weekly_calendar.compute_request_lead_correlations(
        make_df(spark, INCIDENTS, rows),
        make_df(spark, SERVICE_REQUESTS, request_rows),
        max_lead=4,
    )
    half_sqrt_3 = round(math.sqrt(3) / 2, 9)
    assert collect_sorted_tuples(correlations_df, "lead_weeks", "corr") == [
        (0, -half_sqrt_3),
        (1, 1),
        (2, -half_sqrt_3),
        (3, 0),
        (4, None),
    ]


def test_counts_incidents_within_28_days_of_request(spark):
    rows = [
        row
        for days in (-29, -28, -1, 0, 28, 29)
        for row in make_incidents(1, after(days))
    ] + make_incidents(1, block="ELSEWHERE")
    requests_df = make_df(
        spark, SERVICE_REQUESTS, [request("A", MONDAY), request("A", MONDAY)]
    )
    counts_df = locations.count_incidents_near_requests(
        make_df(spark, INCIDENTS, rows), requests_df
    )
    assert collect_sorted_tuples(counts_df.drop("block")) == [
        (MONDAY.date(), 2, 2, 1, 1)
    ]


def test_diagonally_adjacent_hot_cells_form_one_cluster(spark):
    # The mean of the twelve cells is 2, so a count of 4 is exactly at the hot spot threshold.
    counts = {(499, 999): 4, (500, 499): 6, (1_500, 1): 4, (1_000, 1): 2} | {
        (9_000, 500 * n + 1): 1 for n in range(8)
    }
    rows = [
        row
        for (x, y), num_rows in counts.items()
        for row in make_incidents(num_rows, x_coordinate=str(x), y_coordinate=str(y))
    ]
    assert collect_sorted_tuples(
        locations.find_hot_spots(make_df(spark, INCIDENTS, rows))
    ) == [
        (0, 1, 4, 0, 1, 2, 10),
        (1, 0, 6, 0, 1, 2, 10),
        (3, 0, 4, 3, 0, 1, 4),
    ]


def test_block_ranking_breaks_ties_lexicographically_and_reports_share_of_beat_total(
    spark,
):
    rows = (
        make_incidents(2, block="b")
        + make_incidents(1, block="a")
        + make_incidents(1, block="Z")
        + make_incidents(5, mid_month_date(2017), block="a")
        + make_incidents(1, block=None)
    )
    top_blocks_df = locations.rank_blocks_by_beat(make_df(spark, INCIDENTS, rows), k=2)
    assert collect_sorted_tuples(top_blocks_df.drop("beat")) == [
        (1, "b", 2, 0.5),
        (2, "Z", 1, 0.25),
    ]


def test_correlated_beats_are_grouped_transitively(spark):
    # Once centered, the first three vectors are 30 degrees apart: adjacent pairs correlate at 0.87, the ends at 0.5.
    counts_by_beat = {
        "30": (0, 0, 1),
        "4": (0, 1, 2),
        "200": (0, 1, 1),
        "5": (1, 0, 0),
        "6": (1, 1, 1),
    }
    rows = [
        row
        for beat, yearly_counts in counts_by_beat.items()
        for n in range(3)
        for row in make_incidents(yearly_counts[n], mid_month_date(2016 + n), beat=beat)
    ]
    groups_df = yearly.group_correlated_beats(
        make_df(spark, INCIDENTS, rows), range(2016, 2019), at_least=0.8
    )
    assert collect_sorted_tuples(groups_df) == [
        ("200", 1, "4", 3),
        ("30", 1, "4", 3),
        ("4", 2, "4", 3),
        ("5", 0, "5", 1),
        ("6", 0, "6", 1),
    ]


def test_trailing_features_use_ten_bar_range_frame_not_row_frame(spark):
    rows = [
        bar(1, bar_num, profit)
        for bar_num, profit in [(1, 9), (2, 1), (2, 3), (11, 6), (12, 0), (23, 5)]
    ]
    features_df = bar_features.build_trailing_features(make_df(spark, TRADE_BARS, rows))
    assert collect_sorted_tuples(
        features_df, "bar_num", "history_cnt", "p_last", "p_mean", "p_min", "p_max"
    ) == [
        (11, 2, 3, 6, 3, 9),
        (12, 2, 6, 4.5, 3, 6),
        (23, 0, None, None, None, None),
    ]


@pytest.fixture(scope="module")
def rows(spark):
    """Build model rows for two trades whose first block has last profit 4 and mean 3. Only trade 1 runs into July."""
    bar_specs = [
        (trade_id, bar_num, profit, "2015-05")
        for trade_id in (1, 2)
        for bar_num, profit in ((9, 2), (10, 4))
    ]
    bar_specs += [(1, 11, 2, "2015-06"), (2, 11, 6, "2015-06")]
    bar_specs += [(1, 12, 8, "2015-07"), (1, 13, 0, "2015-07"), (1, 14, 4, "2015-08")]
    return profit_folds.build_model_rows(
        make_df(spark, TRADE_BARS, [bar(*spec) for spec in bar_specs])
    )


class TestOneFold:
    def test_fold_sizes(self, rows):
        sizes = collect_sorted_tuples(profit_folds.compute_fold_sizes(rows, FOLDS_2015))
        assert sizes == [
            (2015, "1-6", 2015, 7, 2, 2, 2, 1, 1),
            (2015, "7-12", 2016, 1, 3, 0, 1, 0, 0),
        ]

    def test_drift_is_null_for_zero_variance(self, rows):
        drift_df = profit_folds.compute_feature_drift(
            rows.filter("profit != 0"), FOLDS_2015[:1]
        ).filter("feature IN ('profit', 'p_last')")
        sqrt_2 = round(math.sqrt(2), 9)
        assert [row[2:] for row in collect_sorted_tuples(drift_df)] == [
            ("p_last", 4, 4, 0, None),
            ("profit", 4, 8, round(math.sqrt(8), 9), sqrt_2),
        ]

    def test_last_value_baseline_excludes_zero_profit(self, rows):
        assert collect_sorted_tuples(
            profit_folds.evaluate_last_value_baseline(rows, FOLDS_2015)
        ) == [(2015, "1-6", 1, 0.5), (2015, "7-12", 0, None)]

    def test_summary_staleness(self, rows):
        assert collect_sorted_tuples(profit_folds.evaluate_summary_staleness(rows)) == [
            (1, 2, 4, 5, pytest.approx(2 / 3), 0.5),
            (2, 1, 16, 25, 0.5, 0.625),
            (3, 1, 16, 9, None, None),
            (4, 1, 0, 1, 0, 0.25),
        ]


def test_near_repeat_limits_of_500_feet_and_14_days_are_inclusive(spark):
    offsets_by_id = {
        2: (-14, 300, 400),
        3: (-15, 0, 0),
        4: (-1, 0, 501),
        5: (0, 0, 0),
        6: (-2, -500, 0),
        7: (-2, -500, 0),
    }
    rows = [
        incident(
            incident_id,
            after(days),
            x_coordinate=str(1_000 + dx),
            y_coordinate=str(1_000 + dy),
        )
        for incident_id, (days, dx, dy) in ({1: (0, 0, 0)} | offsets_by_id).items()
    ]
    rows.append(rows[5] | {"incident_id": 0, "primary_type": "ARSON"})
    near_repeats_df = targeting.find_near_repeats(
        make_df(spark, INCIDENTS, rows)
    ).filter("incident_id <= 1")
    assert collect_sorted_tuples(near_repeats_df) == [
        (0, 0, None, None, None),
        (1, 3, 6, 500, 2),
    ]


def test_hit_rates_round_up_top_block_count_and_exclude_test_year_from_ranking(spark):
    counts = {
        ("A", 2016): 2,
        ("B", 2018): 2,
        ("C", 2017): 1,
        ("C", 2015): 9,
        ("A", 2019): 1,
        ("new", 2019): 3,
    }
    rows = [
        row
        for (block, year), num_rows in counts.items()
        for row in make_incidents(num_rows, mid_month_date(year), block=block)
    ]
    rates_df = targeting.compute_hit_rates(
        make_df(spark, INCIDENTS, rows), range(2014, 2020), percents=(1, 34)
    )
    assert collect_sorted_tuples(rates_df.filter("test_year IN (2014, 2019)")) == [
        (2014, 1, 0, 0, None, 0, 0, None),
        (2014, 34, 0, 0, None, 0, 0, None),
        (2019, 1, 3, 1, 0.4, 4, 1, 0.25),
        (2019, 34, 3, 2, 0.8, 4, 1, 0.25),
    ]


def test_daily_pnl_carries_profit_forward_over_days_without_bars(spark):
    bar_specs = [
        (1, 1, 9, 1),
        (1, 2, -2, 1),
        (2, 1, 4, 2),
        (2, 1, 5, 2),
        (1, 3, -4.5, 5),
        (3, 1, 99, 32),
    ]
    rows = [
        bar(trade_id, bar_num, profit, time_stamp=f"2015-03-{day:02}")
        for trade_id, bar_num, profit, day in bar_specs
    ]
    daily_pnl = collect_sorted_tuples(
        trading.compute_daily_pnl(make_df(spark, TRADE_BARS, rows))
    )
    assert [(row[0].day, *row[1:]) for row in daily_pnl] == [
        (1, 1, -2, -2, 2),
        (2, 2, 5, 3, 0),
        (5, 1, -2.5, 0.5, 2.5),
    ]
