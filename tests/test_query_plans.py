"""Test physical plan properties that affect scalability but are not visible in query results."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.grouping import with_group_totals
from panelcast.operators.joins import (
    BROADCAST_ROWS_SETTING,
    broadcast_if_small,
    build_key_filter,
)
from panelcast.plans import bar_features, loads, locations, weekly_features
from panelcast.session import temporary_settings
from panelcast.sources.readers import load, read_table
from panelcast.sources.schemas import INCIDENTS, SIGNALS, TRADE_BARS
from panelcast.sources.writers import write_table

# Lower the thresholds so that AQE treats a partition of a few thousand rows as skewed.
SKEW_SENSITIVE_CONF = {
    BROADCAST_ROWS_SETTING: "100",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    limits = {
        "spark.sql.maxMetadataStringLength": "10000",
        "spark.sql.debug.maxToStringFields": "200",
    }
    with temporary_settings(spark, limits):
        yield


def plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def test_year_filter_and_column_pruning_are_pushed_down(spark, awkward_dir):
    plan_text = plan(locations.top_block_prefixes(spark, awkward_dir))
    assert "ReadSchema: struct<block:string,incident_year:string>" in plan_text
    assert re.search(
        r"PushedFilters: \[.*StringContains\(incident_year,2018\)", plan_text
    )
    assert "TakeOrderedAndProject" in plan_text


def test_weekly_features_parse_timestamps_once_and_use_one_window(spark, awkward_dir):
    plan_text = plan(weekly_features.weekly_forecast_features(spark, awkward_dir))
    assert plan_text.count("RLIKE(occurred_at") == 1
    assert plan_text.count("FileScan") == 2
    assert plan_text.count("Window [") == 1
    assert "partial_count" in plan_text


def test_top_n_applies_partial_group_limit_before_shuffle(spark, awkward_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        plan(locations.top_blocks_per_beat(spark, awkward_dir)),
    )


def test_profit_features_scan_source_once_and_aggregate_three_columns_without_sorting(
    spark, awkward_dir
):
    plan_text = plan(bar_features.bar_profit_features(spark, awkward_dir))
    assert "trade_bars.parquet" not in plan_text and "SortAggregate" not in plan_text
    assert (
        plan_text.count("FileScan") == 2
        and "ReadSchema: struct<trade_id:bigint,bar_num:int,profit:double>" in plan_text
    )


def test_year_filter_prunes_typed_table_partitions(spark, tmp_path, awkward_dir):
    loads.load_incidents(spark, INCIDENTS.path(awkward_dir), str(tmp_path))
    incidents = read_table(spark, str(tmp_path / "typed_incidents"), INCIDENTS)
    assert re.search(
        r"PartitionFilters: \[year#\d+ IN \(2018,2019,2020\)",
        plan(locations.busiest_prefixes(incidents)),
    )

    write_table(
        loads.typed_bars(load(spark, awkward_dir, TRADE_BARS)),
        str(tmp_path / "bars"),
        ["period"],
    )
    features = bar_features.build_profit_features(
        read_table(spark, str(tmp_path / "bars"), TRADE_BARS), years=range(2014, 2015)
    )
    assert re.search(r"PartitionFilters: \[[^\]]*period", plan(features))


def test_key_filter_uses_separate_range_for_outlier_key(spark, awkward_dir):
    keys = spark.range(2_000, 2_010).union(spark.range(7, 8)).toDF("incident_id")
    pushed_filters = re.search(
        r"PushedFilters: \[.*?\]",
        plan(build_key_filter(keys)(load(spark, awkward_dir, INCIDENTS))),
    )[0]
    assert re.findall(r"\d+", pushed_filters) == ["7", "7", "2000", "2009"]


def test_bars_are_not_broadcast_despite_small_file_size(spark, awkward_dir):
    assert "Broadcast" not in plan(
        bar_features.bar_profit_features(spark, awkward_dir).dropna()
    )


@pytest.mark.parametrize(
    "row_cnt, join", [(10, "BroadcastHashJoin"), (11, "SortMergeJoin")]
)
def test_broadcast_respects_row_count_threshold(spark, row_cnt, join):
    with temporary_settings(spark, {BROADCAST_ROWS_SETTING: "10"}):
        assert join in plan(
            spark.range(100).join(broadcast_if_small(spark.range(row_cnt)), "id")
        )


def test_group_totals_join_splits_skewed_partition(spark):
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS noise"
    )
    with temporary_settings(spark, SKEW_SENSITIVE_CONF):
        totals_df = with_group_totals(skewed_df, ["key"], size=F.count("*"))
        assert max(row.size for row in totals_df.collect()) == 10_000
        assert "skew=true" in plan(totals_df)


def test_block_summary_join_splits_skewed_partition(spark):
    bars = spark.range(9_000, numPartitions=8).selectExpr(
        "1L AS trade_id",
        "string(if(id % 3 = 0, 15, id)) AS bar_num",
        "'2015-03' AS time_stamp",
        "'long' AS side",
        *(f"string(hash(id, '{name}')) AS {name}" for name in ("profit", *SIGNALS)),
    )
    with temporary_settings(spark, SKEW_SENSITIVE_CONF):
        features = bar_features.build_profit_features(bars)
        assert sum(row.bar_num == 15 for row in features.collect()) == 3_000
        assert "skew=true" in plan(features)
