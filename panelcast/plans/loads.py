"""Load raw exports into tables. Invalid rows are quarantined, never dropped."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.catalog import job, query
from panelcast.functions.parsing import parse_int, parse_number, parse_numbers, truncate
from panelcast.functions.weeks import iso_year
from panelcast.operators.projection import (
    drop_null_rows,
    has_no_null,
    with_columns_once,
)
from panelcast.plans.bars import filter_valid_bars, signal_columns
from panelcast.plans.incidents import (
    CELL_INPUT_COLUMNS,
    received_day,
    stated_month,
    stored_year,
    violent_flag,
    with_parsed_fields,
)
from panelcast.plans.locations import block_prefix
from panelcast.sources.readers import to_export_format, read_csv, read_table
from panelcast.sources.schemas import INCIDENTS, SERVICE_REQUESTS, SIGNALS, TRADE_BARS
from panelcast.sources.workspace import new_temp_path
from panelcast.sources.writers import write_csv, write_parquet, write_table


def typed_incidents(incidents: DataFrame) -> DataFrame:
    """Parse the incident columns and add calendar fields and flags. Unparseable values become null.

    Any incident analysis can read this table in place of the raw export and produce the same results.
    """
    typed = with_parsed_fields(
        incidents.withColumn("stated_month", stated_month(incidents))
    )
    day = F.to_date("occurred_at")
    return typed.withColumnRenamed("incident_year", "year").withColumns(
        {
            "occurred_on": day,
            "month": F.month(day),
            "week": F.weekofyear(day),
            "iso_year": iso_year(day),
            "weekday": F.dayofweek(day),
            "hour": F.hour("occurred_at"),
            "violent": violent_flag(),
            "block_prefix": block_prefix(),
        }
    )


def typed_bars(bars: DataFrame) -> DataFrame:
    """Return valid bars with parsed numeric columns and their ``period``. Unparseable signals become null."""
    typed = with_columns_once(filter_valid_bars(bars), signals=parse_numbers(SIGNALS))
    flattened = typed.selectExpr(
        "trade_id",
        "bar_num",
        "time_stamp",
        "side",
        "profit",
        *signal_columns("signals"),
    )
    return flattened.withColumn("period", _bar_period())


def filter_rejected_bars(bars: DataFrame) -> DataFrame:
    """Return invalid bars with their raw values, ``period``, and the rejection reason in ``status``."""
    is_unparseable = (
        parse_int(F.col("bar_num")).isNull() | parse_number(F.col("profit")).isNull()
    )
    status = F.when(~has_no_null(TRADE_BARS.columns), "incomplete").when(
        is_unparseable, "unreadable"
    )
    return (
        with_columns_once(bars, status=status)
        .filter("status IS NOT NULL")
        .withColumn("period", _bar_period())
    )


def reconcile_bars(loaded: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Compute control totals per period and status. ``bar_cnt`` sums to the input row count."""
    counts = [
        F.count("*").alias("bar_cnt"),
        F.count_distinct("trade_id").alias("trade_cnt"),
    ]
    null_signals = F.expr(
        " + ".join(f"CAST({name} IS NULL AS INT)" for name in SIGNALS)
    )
    totals = [
        F.sum(truncate(F.col("profit"))).alias("profit_sum"),
        F.sum(null_signals).alias("null_signals"),
    ]
    return (
        loaded.groupBy("period", F.lit("loaded").alias("status"))
        .agg(*counts, *totals)
        .unionByName(
            quarantined.groupBy("period", "status").agg(*counts),
            allowMissingColumns=True,
        )
    )


def request_register(requests: DataFrame) -> DataFrame:
    """Aggregate to one record per request number. ``block`` is the minimum value on the earliest received date."""
    valid = drop_null_rows(
        with_columns_once(requests, day=received_day()), ["request_number", "day"]
    )
    daily = valid.groupBy("request_number", "day").agg(
        F.count("*").alias("row_cnt"), F.min("block").alias("block")
    )
    return daily.groupBy("request_number").agg(
        F.min("day").alias("first_received"),
        F.max("day").alias("last_received"),
        F.sum("row_cnt").alias("row_cnt"),
        F.count("*").alias("day_cnt"),
        F.min_by("block", "day").alias("block"),
    )


def filter_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the raw rows excluded from :func:`request_register`, with the rejection ``reason``."""
    reason = F.when(F.col("request_number").isNull(), "no_number").when(
        received_day().isNull(), "unreadable_date"
    )
    return with_columns_once(requests, reason=reason).filter("reason IS NOT NULL")


def _bar_period() -> Column:
    month = F.col("time_stamp").substr(1, 7)
    return F.when(month.rlike(r"\A[0-9]{4}-[0-9]{2}"), month).otherwise("unknown")


@job
def load_incidents(
    spark: SparkSession,
    incidents_path: str,
    output_path: str,
    input_format: str | None = None,
) -> DataFrame:
    """Overwrite the ``typed_incidents`` table, partitioned by year. Rows with a null year get their own partition."""
    required = ["incident_id", "block", "arrest", *CELL_INPUT_COLUMNS]
    incidents = read_table(
        spark,
        incidents_path,
        INCIDENTS,
        input_format,
        required,
        optional=INCIDENTS.columns,
    )
    return write_table(
        typed_incidents(incidents), f"{output_path}/typed_incidents", ["year"]
    )


@job
def load_bars(
    spark: SparkSession,
    bars_path: str,
    output_path: str,
    input_format: str | None = None,
) -> DataFrame:
    """Overwrite the ``typed_bars`` (partitioned by month), ``quarantined_bars`` and ``bar_totals`` tables.

    Returns control totals computed from the written tables. Raises ``RuntimeError`` if they do not match the input
    row count.
    """
    bars = read_table(spark, bars_path, TRADE_BARS, input_format)
    loaded = write_table(typed_bars(bars), f"{output_path}/typed_bars", ["period"])
    quarantined = write_table(
        filter_rejected_bars(bars), f"{output_path}/quarantined_bars"
    )
    totals = write_table(
        reconcile_bars(loaded, quarantined), f"{output_path}/bar_totals"
    )

    rows_read = bars.count()
    rows_written = totals.agg(F.zeroifnull(F.sum("bar_cnt"))).first()[0]
    if rows_written != rows_read:
        raise RuntimeError(
            f"Read {rows_read} bars from {bars_path}, but stored {rows_written}."
        )
    return totals


@job
def load_requests(
    spark: SparkSession,
    requests_path: str,
    output_path: str,
    input_format: str | None = None,
) -> DataFrame:
    """Overwrite the ``request_register`` and ``quarantined_requests`` tables and return the register."""
    requests = read_table(spark, requests_path, SERVICE_REQUESTS, input_format)
    write_parquet(
        filter_rejected_requests(requests), f"{output_path}/quarantined_requests"
    )
    return write_table(request_register(requests), f"{output_path}/request_register")


@job
def export_incidents(
    spark: SparkSession,
    incidents_path: str,
    output_path: str,
    input_format: str | None = None,
    last_history_year: int = 2017,
) -> DataFrame:
    """Write CSV with headers to ``published_incidents``: overwrite with historical rows, then append the rest.

    Returns the output as read back, which matches the input except that empty strings become null.
    """
    incidents = to_export_format(
        read_table(spark, incidents_path, INCIDENTS, input_format), INCIDENTS
    )
    is_historical = F.coalesce(stored_year() <= last_history_year, F.lit(False))
    export_dir = f"{output_path}/published_incidents"
    write_csv(incidents.filter(is_historical), export_dir, mode="overwrite")
    write_csv(incidents.filter(~is_historical), export_dir, mode="append")
    return read_csv(spark, export_dir, INCIDENTS.schema, multiline=True)


@query
def incident_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incidents into a table partitioned by year and return their timestamps, calendar fields and flags."""
    stored = load_incidents(
        spark, INCIDENTS.path(data_dir), new_temp_path(spark, "typed-incidents")
    )
    calendar_columns = [
        "occurred_at",
        "occurred_on",
        "year",
        "month",
        "week",
        "iso_year",
        "weekday",
        "hour",
    ]
    return stored.select(
        "incident_id", *calendar_columns, "arrest", "violent", "beat", "block_prefix"
    )


@query
def bar_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bars into a typed monthly table and a quarantine table, and return the control totals."""
    return load_bars(
        spark, TRADE_BARS.path(data_dir), new_temp_path(spark, "typed-bars")
    )


@query
def request_register_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one record per vacant-building request, merging duplicate and follow-up calls."""
    return load_requests(
        spark, SERVICE_REQUESTS.path(data_dir), new_temp_path(spark, "request-register")
    )


@query
def incident_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export incidents to CSV and read them back."""
    return export_incidents(
        spark, INCIDENTS.path(data_dir), new_temp_path(spark, "incident-export")
    )
