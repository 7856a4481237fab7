"""Data quality audits for input records that the analyses would otherwise silently drop or double-count."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.catalog import query
from panelcast.functions.parsing import is_digits, parse_flag, parse_int, parse_numbers
from panelcast.functions.weeks import iso_year
from panelcast.operators.changes import latest_per_key
from panelcast.operators.grouping import count_by
from panelcast.operators.joins import hint_sort_merge
from panelcast.operators.projection import (
    drop_null_rows,
    has_no_null,
    select_non_null,
    with_columns_once,
)
from panelcast.plans.bars import (
    BLOCK_SIZE,
    MEASURES,
    bar_month,
    bar_year,
    with_numeric_profit,
)
from panelcast.plans.incidents import occurred_day, received_day, stored_year
from panelcast.plans.updates import UPDATE_ORDER
from panelcast.sources.readers import load
from panelcast.sources.schemas import (
    INCIDENT_UPDATES,
    INCIDENTS,
    SERVICE_REQUESTS,
    TRADE_BARS,
    Table,
)
from panelcast.sources.workspace import checkpoint


def audit_column_quality(
    df: DataFrame, table: Table, parse_exprs: Mapping[str, Column]
) -> DataFrame:
    """Count null and unparseable values in a single scan, returning one row per audited column.

    A value is unparseable if it is non-null but its expression in ``parse_exprs`` evaluates to null.
    """
    counts = df.agg(
        F.count("*").alias("total_rows"),
        F.array(*map(F.count, parse_exprs)).alias("filled"),
        F.array(*map(F.count, parse_exprs.values())).alias("readable"),
    )
    column_stats = F.arrays_zip(
        F.lit(list(parse_exprs)).alias("column_name"), "filled", "readable"
    )
    return counts.select("total_rows", F.inline(column_stats)).select(
        F.lit(table.name).alias("table_name"),
        "column_name",
        "total_rows",
        (F.col("total_rows") - F.col("filled")).alias("null_rows"),
        (F.col("filled") - F.col("readable")).alias("unreadable_rows"),
    )


def audit_incident_quality(incidents: DataFrame) -> DataFrame:
    """Run :func:`audit_column_quality` on incidents. A beat is valid only if it consists entirely of digits."""
    parse_exprs = {
        "occurred_at": occurred_day(),
        "block": F.col("block"),
        "primary_type": F.col("primary_type"),
        "arrest": parse_flag(F.col("arrest")),
        "beat": F.when(is_digits(F.col("beat")), True),
        "incident_year": stored_year(),
    }
    return audit_column_quality(incidents, INCIDENTS, parse_exprs)


def audit_request_quality(requests: DataFrame) -> DataFrame:
    """Run :func:`audit_column_quality` on the two columns that determine whether a request is counted."""
    parse_exprs = {
        "request_number": F.col("request_number"),
        "received_date": received_day(),
    }
    return audit_column_quality(requests, SERVICE_REQUESTS, parse_exprs)


def audit_bar_quality(bars: DataFrame) -> DataFrame:
    """Run :func:`audit_column_quality` on all bar columns. A timestamp is valid if both its year and month parse."""
    parse_exprs = {
        "trade_id": F.col("trade_id"),
        "bar_num": parse_int(F.col("bar_num")),
        "time_stamp": bar_year() * 12 + bar_month(),
        "side": F.col("side"),
        **{name: F.get("measures", index) for index, name in enumerate(MEASURES)},
    }
    return audit_column_quality(
        with_columns_once(bars, measures=parse_numbers(MEASURES)),
        TRADE_BARS,
        parse_exprs,
    )


def find_duplicate_cases(incidents: DataFrame) -> DataFrame:
    """Find duplicate case numbers and count their distinct combinations of time, block, type and beat."""
    versions = (
        drop_null_rows(incidents, ["case_number"])
        .groupBy("case_number", "occurred_at", "block", "primary_type", "beat")
        .agg(
            F.count("*").alias("record_cnt"), F.min("incident_id").alias("incident_id")
        )
    )
    cases = versions.groupBy("case_number").agg(
        F.sum("record_cnt").alias("record_cnt"),
        F.min("incident_id").alias("first_incident_id"),
        F.count("*").alias("version_cnt"),
    )
    return cases.filter("record_cnt > 1")


def count_week_year_mismatches(incidents: DataFrame) -> DataFrame:
    """Count the weekly panel's incidents whose stored year differs from their ISO week-year, per stored year.

    These incidents are shifted by about a year in their series, which distorts lags and labels. ``wrong_year_cnt``
    counts those whose stored year does not match their timestamp. ``year_edge_cnt`` counts those that are recorded
    correctly but fall on days around New Year that belong to an ISO week of the adjacent year.
    """
    parsed = select_non_null(incidents, "beat", year=stored_year(), day=occurred_day())
    is_iso_mismatch = F.col("year") != iso_year(F.col("day"))
    matches_calendar_year = F.col("year") == F.year("day")
    return parsed.groupBy("year").agg(
        F.count("*").alias("incident_cnt"),
        F.count_if(is_iso_mismatch & ~matches_calendar_year).alias("wrong_year_cnt"),
        F.count_if(is_iso_mismatch & matches_calendar_year).alias("year_edge_cnt"),
        F.avg(is_iso_mismatch.cast("int")).alias("misplaced_share"),
    )


def audit_change_feed(incidents: DataFrame, updates: DataFrame) -> DataFrame:
    """Count each daily batch's messages by their outcome after the entire change feed is applied.

    A message is a duplicate, is superseded, or is the latest for its incident. The latest message updates, inserts or
    deletes an incident in the snapshot, or withdraws an unknown one. These six counts sum to ``message_cnt``, and
    ``added_cnt - removed_cnt`` is the net change in the table's row count.
    """
    deduped = checkpoint(
        count_by(updates, ["incident_id", "withdrawn", *UPDATE_ORDER], "deliveries")
    )
    snapshot_ids = hint_sort_merge(
        incidents.selectExpr("incident_id", "true AS is_known")
    )
    latest = latest_per_key(deduped, ["incident_id"], UPDATE_ORDER).join(
        snapshot_ids, "incident_id", "left"
    )
    is_known = F.col("is_known").isNotNull()
    is_withdrawn = F.col("withdrawn")
    outcomes = {
        "replaced_cnt": ~is_withdrawn & is_known,
        "added_cnt": ~is_withdrawn & ~is_known,
        "removed_cnt": is_withdrawn & is_known,
        "unknown_withdrawal_cnt": is_withdrawn & ~is_known,
    }
    applied = latest.groupBy("published_at").agg(
        *(F.count_if(cond).alias(name) for name, cond in outcomes.items())
    )
    totals = deduped.groupBy("published_at").agg(
        F.sum("deliveries").alias("message_cnt"), F.count("*").alias("updates")
    )
    batches = totals.join(applied, "published_at", "left").fillna(0, list(outcomes))
    return batches.select(
        "published_at",
        "message_cnt",
        (F.col("message_cnt") - F.col("updates")).alias("copy_cnt"),
        (F.col("updates") - sum(map(F.col, outcomes))).alias("superseded_cnt"),
        *outcomes,
    )


def audit_bar_sequences(bars: DataFrame, size: int = BLOCK_SIZE) -> DataFrame:
    """Count each trade's rows and valid bars, plus its missing, duplicate and conflicting bars from number 1 onward.

    A missing closing bar has the most impact, since it leaves the entire next block without features. Gaps are
    counted by subtraction, so an outlier bar number adds no overhead.
    """
    parsed = with_numeric_profit(drop_null_rows(bars, ["trade_id"]))
    valid_bar_num = F.when(has_no_null(TRADE_BARS.columns), F.col("bar_num")).alias(
        "number"
    )
    bar_stats = parsed.groupBy("trade_id", valid_bar_num).agg(
        F.count("*").alias("copies"),
        (F.min("profit") < F.max("profit")).alias("conflicting"),
    )
    bar_num = F.col("number")
    row_cnt = F.col("copies")
    in_sequence = bar_num >= 1
    last_bar = F.greatest(F.max(bar_num), F.lit(0))
    return bar_stats.groupBy("trade_id").agg(
        F.sum(row_cnt).alias("row_cnt"),
        F.sum(F.when(bar_num.isNotNull(), row_cnt).otherwise(0)).alias("kept_cnt"),
        last_bar.alias("last_bar"),
        (last_bar - F.count_if(in_sequence)).alias("missing_bars"),
        (
            F.floor(last_bar / size) - F.count_if(in_sequence & (bar_num % size == 0))
        ).alias("missing_closers"),
        F.count_if(in_sequence & (row_cnt > 1)).alias("repeated_bars"),
        F.count_if(in_sequence & F.col("conflicting")).alias("conflicting_bars"),
    )


@query
def input_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and unparseable values in every input column that the analyses depend on."""
    return (
        audit_incident_quality(load(spark, data_dir, INCIDENTS))
        .unionByName(audit_request_quality(load(spark, data_dir, SERVICE_REQUESTS)))
        .unionByName(audit_bar_quality(load(spark, data_dir, TRADE_BARS)))
    )


@query
def repeated_case_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases recorded under multiple IDs, which inflate every incident count."""
    return find_duplicate_cases(load(spark, data_dir, INCIDENTS))


@query
def week_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents assigned to the wrong year in the weekly panel, by cause."""
    return count_week_year_mismatches(load(spark, data_dir, INCIDENTS))


@query
def update_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute change feed control totals showing each daily batch's effect on the incident table."""
    return audit_change_feed(
        load(spark, data_dir, INCIDENTS), load(spark, data_dir, INCIDENT_UPDATES)
    )


@query
def bar_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each trade's missing, duplicate and conflicting bars, and its missing closing bars."""
    return audit_bar_sequences(load(spark, data_dir, TRADE_BARS))
