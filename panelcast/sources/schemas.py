"""Schemas of the five input tables. They come from CSV exports, so columns are strings unless a type is given."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import combinations


@dataclass(frozen=True)
class Table:
    """Schema definition for an input table.

    ``types`` holds the types of non-string columns. ``titles`` maps snake-case aliases used in export headers to
    column names. ``parsed_types`` holds the types that string columns have in an already parsed table, and
    ``derived`` lists the additional columns of such a table that analyses use.
    """

    name: str
    columns: tuple[str, ...]
    types: Mapping[str, str] = field(default_factory=dict)
    titles: Mapping[str, str] = field(default_factory=dict)
    parsed_types: Mapping[str, str] = field(default_factory=dict)
    derived: tuple[str, ...] = ()

    def type_of(self, column: str) -> str:
        return self.types.get(column, "string")

    @property
    def schema(self) -> str:
        return ", ".join(f"{column} {self.type_of(column)}" for column in self.columns)

    def path(self, data_dir: str) -> str:
        """Return the table's Parquet path under ``data_dir``."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"


# The 28 trading signals, one for each pair of the eight series: var12, var13, ..., var78.
SIGNALS = tuple(f"var{i}{j}" for i, j in combinations(range(1, 9), 2))

INCIDENTS = Table(
    "incidents",
    columns=(
        "incident_id",
        "case_number",
        "occurred_at",
        "block",
        "offense_code",
        "primary_type",
        "description",
        "premises",
        "arrest",
        "domestic",
        "beat",
        "district",
        "ward",
        "community_area",
        "offense_class",
        "x_coordinate",
        "y_coordinate",
        "incident_year",
        "updated_on",
    ),
    types={"incident_id": "bigint"},
    titles={"id": "incident_id", "date": "occurred_at", "year": "incident_year"},
    parsed_types={
        **dict.fromkeys(("occurred_at", "updated_on"), "timestamp_ntz"),
        **dict.fromkeys(("arrest", "domestic"), "boolean"),
        **dict.fromkeys(("x_coordinate", "y_coordinate", "incident_year"), "int"),
    },
    derived=("stated_month",),
)

INCIDENT_LINES = Table(
    "incident_lines",
    columns=("line_id", "file_name", "line_text"),
    types={"line_id": "bigint"},
)

INCIDENT_UPDATES = Table(
    "incident_updates",
    columns=("update_id", "published_at", "withdrawn", *INCIDENTS.columns),
    types={
        "update_id": "bigint",
        "published_at": "timestamp_ntz",
        "withdrawn": "boolean",
        **INCIDENTS.types,
    },
    titles=INCIDENTS.titles,
)

SERVICE_REQUESTS = Table(
    "service_requests",
    columns=(
        "request_number",
        "received_date",
        "building_state",
        "entry_note",
        "block",
        "district",
    ),
    titles={
        "service_request_number": "request_number",
        "date_service_request_was_received": "received_date",
    },
    parsed_types={"received_date": "date"},
)

TRADE_BARS = Table(
    "trade_bars",
    columns=("trade_id", "bar_num", "time_stamp", "side", "profit", *SIGNALS),
    types={"trade_id": "bigint"},
    parsed_types={"bar_num": "int", **dict.fromkeys(("profit", *SIGNALS), "double")},
    derived=("period",),
)
