"""Apply the change feed (corrections, late reports and withdrawals) to the stored incidents and weekly counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.catalog import job, query
from panelcast.operators.changes import unapplied_changes
from panelcast.operators.grouping import count_by
from panelcast.operators.joins import build_key_filter, hint_sort_merge
from panelcast.operators.keyed_table import KeyedTable
from panelcast.plans.incidents import CELL_KEYS, CELL_INPUT_COLUMNS, with_cell
from panelcast.plans.weekly_features import CELL_COUNTS_SCHEMA
from panelcast.sources.readers import (
    to_export_format,
    create_local_dataframe,
    read_table,
)
from panelcast.sources.schemas import INCIDENT_UPDATES, INCIDENTS
from panelcast.sources.workspace import checkpoint, new_temp_path
from panelcast.sources.writers import write_report, write_table

# For each incident, the latest update by these columns wins, regardless of arrival order.
UPDATE_ORDER = ("published_at", "update_id")

# Year is the leading key so that reads can skip the stored counts of unchanged years.
_COUNT_KEYS = ("year", "week", "beat", "violent")
_CELL_TYPE = "struct<beat: string, violent: int, year: int, week: int>"
_CELL_ASSIGNMENTS_SCHEMA = (
    f"incident_id bigint, published_at timestamp_ntz, update_id bigint, cell {_CELL_TYPE}, "
    f"previous_cell {_CELL_TYPE}, refresh int"
)


def default_feed_columns() -> dict[str, Column]:
    """Return default values of the change feed columns for rows loaded from the export."""
    null_columns = {
        name: F.lit(None).cast(INCIDENT_UPDATES.type_of(name)) for name in UPDATE_ORDER
    }
    return {**null_columns, "withdrawn": F.lit(False)}


class IncidentStore:
    """The stored incident table, kept current by the change feed.

    Each row records the update that produced it, and withdrawn incidents are kept as tombstones. This prevents
    out-of-order or duplicate updates from overwriting newer data or restoring a withdrawn incident.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, INCIDENT_UPDATES.schema, ["incident_id"])

    def exists(self) -> bool:
        return self._table.exists()

    def start_from(self, export: DataFrame) -> None:
        """Initialize the table from the export if it does not already exist."""
        if not self.exists():
            self._table.replace(
                to_export_format(export, INCIDENTS).withColumns(default_feed_columns())
            )

    def apply(self, updates: DataFrame) -> None:
        """Atomically upsert any batch of the change feed. An update replaces the whole record, including nulls.

        Only the batch's incident ids are looked up, and Parquet statistics are used to skip files with no updates.
        """
        applied_updates = self._table.read(
            build_key_filter(updates.select("incident_id"))
        ).filter(F.col("update_id").isNotNull())
        self._table.merge(
            unapplied_changes(updates, applied_updates, ["incident_id"], UPDATE_ORDER)
        )

    def current(self) -> DataFrame:
        """Return non-withdrawn incidents with ``last_update_id``, which is null for rows that were never updated."""
        active_incidents = self._table.read().filter(~F.col("withdrawn"))
        return active_incidents.selectExpr(
            *INCIDENTS.columns, "update_id AS last_update_id"
        )


class WeeklyCounts:
    """Stored weekly counts, maintained incrementally from the change feed.

    A second table maps each incident to its cell. A refresh first writes the previous and new cells of updated
    incidents there, tagged with the refresh id. It then applies the deltas to the counts under the same tag.
    Mismatched tags identify an interrupted refresh, so each delta is applied exactly once.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.counts = KeyedTable(
            spark, f"{path}/counts", CELL_COUNTS_SCHEMA, _COUNT_KEYS
        )
        self._placements = KeyedTable(
            spark, f"{path}/placements", _CELL_ASSIGNMENTS_SCHEMA, ["incident_id"]
        )

    def start_from(self, export: DataFrame) -> None:
        """Initialize the cell assignments and counts from the export. Later refreshes do not need it."""
        defaults = {
            **default_feed_columns(),
            "previous_cell": F.lit(None).cast(_CELL_TYPE),
            "refresh": F.lit(0),
        }
        self._placements.replace(with_cell(export).withColumns(defaults))
        cells = (
            self._placements.read().filter(F.col("cell").isNotNull()).select("cell.*")
        )
        self.counts.replace(count_by(cells, CELL_KEYS, "incident_cnt"))

    def apply(self, updates: DataFrame) -> DataFrame:
        """Apply any batch of the change feed and return the changed cells with ``old_cnt`` and ``new_cnt``."""
        if (last_refresh_tag := self._placements.tag()) != self.counts.tag():
            self._move_incidents(int(last_refresh_tag))
        refresh_id = int(last_refresh_tag or 0) + 1

        incoming = with_cell(updates).selectExpr(
            "incident_id", *UPDATE_ORDER, "if(withdrawn, NULL, cell) AS cell"
        )
        existing = checkpoint(
            self._placements.read(build_key_filter(updates.select("incident_id")))
        )
        pending = unapplied_changes(incoming, existing, ["incident_id"], UPDATE_ORDER)
        assignments = pending.join(
            hint_sort_merge(
                existing.selectExpr("incident_id", "cell AS previous_cell")
            ),
            "incident_id",
            "left",
        )
        self._placements.merge(
            assignments.withColumn("refresh", F.lit(refresh_id)), tag=str(refresh_id)
        )
        return self._move_incidents(refresh_id)

    def _move_incidents(self, refresh_id: int) -> DataFrame:
        assignments = self._placements.written_rows().filter(
            F.col("refresh") == refresh_id
        )
        deltas = assignments.selectExpr(
            "stack(2, previous_cell, -1, cell, 1) AS (cell, step)"
        ).filter("cell IS NOT NULL")
        net_deltas = (
            deltas.select("cell.*", "step")
            .groupBy(*CELL_KEYS)
            .agg(F.sum("step").alias("difference"))
        )
        nonzero_deltas = checkpoint(net_deltas.filter("difference != 0"))
        stored_counts = self.counts.read(
            build_key_filter(nonzero_deltas.select(*_COUNT_KEYS))
        )
        old_cnt = F.zeroifnull("incident_cnt")
        count_columns = old_cnt.alias("old_cnt"), (old_cnt + F.col("difference")).alias(
            "new_cnt"
        )
        changed_cells = checkpoint(
            nonzero_deltas.join(
                hint_sort_merge(stored_counts), list(CELL_KEYS), "left"
            ).select(*CELL_KEYS, *count_columns)
        )
        self.counts.merge(
            changed_cells.withColumn("incident_cnt", F.col("new_cnt")),
            F.col("new_cnt") == 0,
            str(refresh_id),
        )
        return changed_cells


def get_weekly_counts_table(spark: SparkSession, output_path: str) -> KeyedTable:
    """Return the table maintained by :func:`refresh_weekly_counts`."""
    return WeeklyCounts(spark, output_path).counts


@job
def upsert_incidents(
    spark: SparkSession,
    incidents_path: str,
    updates_path: str,
    output_path: str,
    input_format: str | None = None,
) -> DataFrame:
    """Merge the change feed into the stored incident table, initializing it from the export on the first run."""
    store = IncidentStore(spark, output_path)
    store.start_from(read_table(spark, incidents_path, INCIDENTS, input_format))
    store.apply(read_table(spark, updates_path, INCIDENT_UPDATES, input_format))
    return store.current()


@job
def publish_current_incidents(
    spark: SparkSession, store_path: str, output_path: str
) -> DataFrame:
    """Write a snapshot of the stored incident table to ``current_incidents`` as plain Parquet for downstream jobs."""
    store = IncidentStore(spark, store_path)
    if not store.exists():
        raise FileNotFoundError(f"There is no stored incident table at {store_path}.")
    return write_table(store.current(), f"{output_path}/current_incidents")


@job
def refresh_weekly_counts(
    spark: SparkSession,
    incidents_path: str,
    updates_path: str,
    output_path: str,
    input_format: str | None = None,
) -> DataFrame:
    """Incrementally refresh the stored weekly beat counts from the change feed, and write this run's ``changed_cells``.

    The export is read on the first run only. After that, each newly updated incident is subtracted from its previous
    cell and added to its new one. Replaying a feed or restarting after a failure never double-counts.
    """
    weekly_counts = WeeklyCounts(spark, output_path)
    if not weekly_counts.counts.exists():
        weekly_counts.start_from(
            read_table(
                spark,
                incidents_path,
                INCIDENTS,
                input_format,
                ["incident_id", *CELL_INPUT_COLUMNS],
            )
        )
    changed_cells = weekly_counts.apply(
        read_table(spark, updates_path, INCIDENT_UPDATES, input_format)
    )
    return write_table(changed_cells, f"{output_path}/changed_cells")


@job
def compact_stored_table(
    spark: SparkSession, store_path: str, output_path: str
) -> list[str]:
    """Compact a stored table and list the folders it no longer references in ``outdated``.

    Run this once the accumulated changes are a significant fraction of the table, and only with no concurrent writers.
    """
    table = KeyedTable.open(spark, store_path)
    table.compact()
    folders = table.outdated_folders()
    lines = create_local_dataframe(
        spark, ({"line": folder} for folder in folders), "line string"
    )
    write_report(lines, f"{output_path}/outdated", ["line"])
    return folders


@query
def incident_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored incident table after applying the change feed's corrections, late reports and withdrawals."""
    output_path = new_temp_path(spark, "incident-store")
    return upsert_incidents(
        spark, INCIDENTS.path(data_dir), INCIDENT_UPDATES.path(data_dir), output_path
    )


@query
def weekly_counts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new values of the weekly beat counts affected by the change feed."""
    output_path = new_temp_path(spark, "weekly-counts")
    return refresh_weekly_counts(
        spark, INCIDENTS.path(data_dir), INCIDENT_UPDATES.path(data_dir), output_path
    )
