"""Test the incident analyses on worked examples and check the output of their jobs."""

from datetime import datetime

import pytest

from panelcast.plans import eras, locations, profiles, reports, yearly
from panelcast.sources.schemas import INCIDENTS
from tests import samples
from tests.comparing import (
    assert_same_rows,
    run_duckdb_query,
    run_named_statement,
    read_output_lines,
    collect_sorted_tuples,
    with_statements,
)
from tests.samples import incident, make_df_from_tuples


def test_monthly_profile_averages_each_month_over_years_with_data(spark, tmp_path):
    year_months = [(2019, 2)] * 5 + [(2018, 1)] * 2 + [(2019, 1)] * 4 + [(2019, 11)]
    rows = [
        incident(incident_id, datetime(*year_month, 15))
        for incident_id, year_month in enumerate(year_months)
    ]
    export_path = samples.write_export(
        tmp_path / "export.csv", INCIDENTS, rows, samples.EXPORT_HEADER
    )
    profiles.publish_monthly_profile(spark, export_path, str(tmp_path))
    assert read_output_lines(tmp_path / "monthly_profile") == [
        "month,avg_count",
        "1,3.0",
        "2,5.0",
        "11,1.0",
    ]


def test_arrest_profiles_are_written_in_bucket_order(spark, tmp_path):
    rows = [
        incident(1, datetime(2019, 11, 2, 12), arrest=" Y "),
        incident(2, datetime(2019, 3, 10, 2, 30), arrest="TRUE"),
        incident(3, datetime(2019, 3, 10, 0, 5), arrest="1"),
        incident(4, datetime(2019, 5, 5, 5), arrest="pending"),
    ]
    profiles.publish_arrest_profiles(
        spark, samples.write_export(tmp_path / "in.csv", INCIDENTS, rows), str(tmp_path)
    )
    assert read_output_lines(tmp_path / "arrests_by_hour") == [
        "hour,avg_count",
        "0,1.0",
        "2,1.0",
        "12,1.0",
    ]
    assert read_output_lines(tmp_path / "arrests_by_weekday") == [
        "weekday,avg_count",
        "1,2.0",
        "7,1.0",
    ]
    assert read_output_lines(tmp_path / "arrests_by_month") == [
        "month,avg_count",
        "3,2.0",
        "11,1.0",
    ]


def test_blocks_are_grouped_by_prefix_unless_length_is_none(spark):
    incidents_df = samples.make_df(
        spark,
        INCIDENTS,
        [incident(1, block="001XX S B ST"), incident(2, block="001XX N A ST")],
    )
    assert collect_sorted_tuples(locations.busiest_prefixes(incidents_df)) == [
        (1, "001XX", 2)
    ]
    assert collect_sorted_tuples(
        locations.busiest_prefixes(incidents_df, length=None, k=1)
    ) == [(1, "001XX N A ST", 1)]


def test_zero_variance_beat_is_excluded_from_correlation_pairs(spark):
    counts_by_beat = {"3": (4, 4, 4), "10": (1, 2, 4), "9": (2, 5, 3)}
    rows = [
        (beat, 2001 + year_offset, n)
        for beat, counts in counts_by_beat.items()
        for year_offset, n in enumerate(counts)
    ]
    counts_df = make_df_from_tuples(
        spark, "beat string, year int, incident_cnt bigint", rows
    )
    pairs_df = yearly.rank_beat_pairs(counts_df, range(2001, 2004))
    assert collect_sorted_tuples(pairs_df) == [("9", "10", "9-10", round(1 / 7, 9), 1)]


@pytest.mark.parametrize(
    "era_a, era_b, expected",
    [
        (
            [10, 20, 30],
            [12, 18, 36],
            {
                "uniform": (24.666667, 5, 0.000161573),
                "expected": (1.111111, 2, 0.573753421),
                "independence": (0.548064, 2, 0.760307602),
            },
        ),
        (
            [469392, 453728, 448131, 437036, 427086, 392751, 370379],
            [351852, 336102, 307247, 275475, 264370, 269343, 268564],
            {
                "uniform": (210774.945555, 13, 0),
                "expected": (15090.548358, 6, 0),
                "independence": (6054.336254, 6, 0),
            },
        ),
        (
            [5, 5],
            [5],
            {
                "uniform": (0, 2, 1),
                "expected": (None,) * 3,
                "independence": (None,) * 3,
            },
        ),
        ([5], [], dict.fromkeys(["uniform", "expected", "independence"], (None,) * 3)),
    ],
)
def test_compare_eras_computes_all_three_chi_square_modes(
    spark, era_a, era_b, expected
):
    yearly_counts_df = make_df_from_tuples(
        spark,
        "year int, incident_cnt bigint",
        [*enumerate(era_a, 2004), *enumerate(era_b, 2011)],
    )
    actual = eras.compare_eras(eras.assign_eras(yearly_counts_df)).collect()
    assert {row.mode: row[1:] for row in actual} == {
        mode: pytest.approx(row) for mode, row in expected.items()
    }


def test_reports_from_text_files_match_reports_from_table(
    spark, tmp_path, generated_dir
):
    files_query = "SELECT file_name, list(line_text ORDER BY line_id) AS lines FROM incident_lines GROUP BY ALL"
    (tmp_path / "in").mkdir()
    for file in run_duckdb_query(generated_dir, files_query):
        (tmp_path / "in" / file["file_name"]).write_text(
            "\n".join(file["lines"]) + "\n"
        )
    (tmp_path / "blocks").mkdir()
    (tmp_path / "blocks" / "part-earlier").write_text("left by an earlier run\n")

    entries_df = reports.publish_statistics_reports(
        spark, str(tmp_path / "in"), str(tmp_path)
    )

    expected = run_named_statement(generated_dir, "incident_statistics_reports")
    assert_same_rows(entries_df, expected)
    for report, title_indices in {
        "blocks": [0],
        "correlations": [0],
        "eras": [0, 8, 16],
    }.items():
        lines = [line.split("\t") for line in read_output_lines(tmp_path / report)]
        assert [
            index for index, line in enumerate(lines) if len(line) == 1
        ] == title_indices
        expected_rows = sorted(
            (row for row in expected if row["report"] == report),
            key=lambda row: row["line_no"],
        )
        actual = [(line[0], float(line[1])) for line in lines if len(line) == 2]
        assert actual == [
            (row["label"], pytest.approx(row["value"], abs=1.1e-9))
            for row in expected_rows
        ]


def test_reports_accept_extra_columns_and_custom_year_range(spark, tmp_path):
    lines = [
        samples.EXPORT_HEADER,
        samples.csv_line(list(incident(1, datetime(2005, 1, 1)).values())),
    ]
    (tmp_path / "export.csv").write_text(
        "".join(f'{line},1.5,"(1.5, -2.5)"\n' for line in lines)
    )
    paths = str(tmp_path / "export.csv"), str(tmp_path)
    reports.publish_statistics_reports(
        spark, *paths, field_count=21, block_years=range(2005, 2007)
    )
    assert read_output_lines(tmp_path / "blocks") == [
        "The 10 block prefixes with the most incidents, 2005-2006",
        "001XX\t1",
    ]
    assert read_output_lines(tmp_path / "eras") == [
        "Incidents per year, 2004-2010",
        "2005\t1",
        "Incidents per year, 2011-2017",
        "Chi-square test against equal yearly counts",
        "p_value\tundefined",
    ]


@pytest.mark.parametrize("data", ["generated_dir", "awkward_dir", "empty_dir"])
def test_approx_frequent_blocks_are_within_error_bounds(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact_rows = run_duckdb_query(
        data_dir,
        "SELECT block, count(*) AS n FROM incidents WHERE block IS NOT NULL GROUP BY block",
    )
    exact_counts = {row["block"]: row["n"] for row in exact_rows}
    total = sum(exact_counts.values())
    actual = locations.approx_frequent_blocks(spark, data_dir).collect()
    assert {
        block for block, count in exact_counts.items() if count >= total / 1000
    } <= {row.block for row in actual}
    for row in actual:
        assert row.total_cnt == total
        assert exact_counts[row.block] >= 0.9 * total / 1000
        assert abs(row.est_count - exact_counts[row.block]) <= total / 10_000


@pytest.mark.parametrize("data", ["generated_dir", "awkward_dir", "empty_dir"])
def test_approx_distinct_blocks_are_within_error_bounds(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact_query = """
        SELECT district, coalesce(year::VARCHAR, 'all') AS period, count(*) AS n, count(DISTINCT block) AS blocks
        FROM read_incidents
        WHERE district IS NOT NULL AND block IS NOT NULL AND year IS NOT NULL
        GROUP BY district, ROLLUP (year)
        ORDER BY ALL
    """
    assert collect_sorted_tuples(locations.approx_distinct_blocks(spark, data_dir)) == [
        (
            row["district"],
            row["period"],
            row["n"],
            pytest.approx(row["blocks"], rel=0.05, abs=2),
        )
        for row in run_duckdb_query(
            data_dir, with_statements(exact_query, "read_incidents")
        )
    ]
