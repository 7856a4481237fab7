"""Builders for test input rows. All data is synthetic, including the deliberately malformed values."""

import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelcast.sources.readers import create_local_dataframe
from panelcast.sources.schemas import (
    INCIDENT_LINES,
    INCIDENT_UPDATES,
    INCIDENTS,
    SERVICE_REQUESTS,
    SIGNALS,
    TRADE_BARS,
    Table,
)

TABLES = (INCIDENTS, INCIDENT_LINES, INCIDENT_UPDATES, SERVICE_REQUESTS, TRADE_BARS)

EXPORT_HEADER = (
    "ID,Case Number,Date,Block,Offense Code,Primary Type,Description,Premises,Arrest,Domestic,Beat,District,Ward,"
    "Community Area,Offense Class,X Coordinate,Y Coordinate,Year,Updated On"
)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

_EDGE_CASE_INTEGERS = [
    None,
    "",
    "n/a",
    " 2018 ",
    "+2019",
    "02016",
    "2017.0",
    "2018\n",
    "\t2019",
    "٢٠١٨",
    "12018",
    "-2018",
]
_EDGE_CASE_NUMBERS = [
    None,
    "",
    "NA",
    "NaN",
    "#ERR",
    "Infinity",
    "1e999",
    "1f",
    "0x1p3",
    " 2.5 ",
    "+.5",
    "-3.",
    "1E1",
    "4\n",
]
_EDGE_CASE_VALUES = {
    "case_number": [None, "", "SHARED", "shared"],
    "occurred_at": [
        None,
        "",
        "unknown",
        "2016-03-04T10:00:00",
        "03/04/2016",
        "02/30/2016 01:00:00 PM",
        "02/29/2016 12:00:00 am",
        "02/29/2015 12:00:00 AM",
        "13/01/2016 01:00:00 PM",
        "03/04/2016 00:30:00 AM",
        "03/04/2016 25:00:00 PM",
        "3/4/2016 1:00:00 PM",
        "03/04/2016 01:00:00 PM\n",
        "03/04/0000 01:00:00 PM",
        "03/13/2016 02:30:00 AM",
        "11/06/2016 01:30:00 AM",
        "01/01/2016 12:59:59 pm",
        "12/31/2018 11:59:59 PM",
    ],
    "block": [
        None,
        "",
        "XX",
        " 001XX N ELM ST",
        "001xx n elm st",
        "ÉÉÉÉÉÉ",
        "😀😀😀😀😀😀",
        "ｚｚｚｚｚｚ",
    ],
    "primary_type": [None, "", "robbery", "ROBBERY "],
    "description": [
        None,
        "",
        'SAID "STOP", RAN',
        '"',
        "BACK\\SLASH\\",
        "  PADDED  ",
        "ID",
        "LONG " * 2000,
    ],
    "arrest": [
        None,
        "",
        "TRUE",
        " y ",
        "1",
        "t",
        "No",
        "0",
        "pending",
        "\ttrue",
        "yes\n",
    ],
    "beat": [None, "", "UNK", "211", "00211", " 0211", "0211\n", "__unknown", "9" * 30],
    "district": [None, "", "001 "],
    "x_coordinate": [None, "0", "-500", " 1200 ", "1200.5", "2147483647", "2147483648"],
    "incident_year": [*_EDGE_CASE_INTEGERS, "2147483647", "-2147483648"],
    "request_number": [None, "", "V-1", "v-1"],
    "received_date": [
        None,
        "",
        "not given",
        "13/01/2016",
        "2016-01-01",
        "01/01/2016",
        "12/31/2018",
        " 01/05/2016",
    ],
    "trade_id": [None],
    "bar_num": [
        None,
        "?",
        "0",
        "-3",
        "-10",
        " 20 ",
        "+30",
        "11.0",
        "2147483640",
        "2147483647",
        "-2147483648",
    ],
    "time_stamp": [
        None,
        "",
        "not recorded",
        "2015-07",
        "2015/01/05",
        "2014-13-01 00:00:00",
        "2015- 7-01",
        "-999--9",
    ],
    "side": [None, ""],
    "profit": [*_EDGE_CASE_NUMBERS, "3000000000", "0.75", "-0.25"],
    "var12": [*_EDGE_CASE_NUMBERS, "2147483648"],
    "var78": _EDGE_CASE_NUMBERS,
}


def incident(
    incident_id: int, event_time: datetime = datetime(2019, 7, 4, 23, 30), **values
) -> dict:
    defaults = {
        "case_number": f"C{incident_id}",
        "occurred_at": event_time.strftime("%m/%d/%Y %I:%M:%S %p"),
        "block": "001XX N ELM ST",
        "primary_type": "THEFT",
        "arrest": "false",
        "beat": "0111",
        "district": "001",
        "incident_year": str(event_time.year),
    }
    return (
        dict.fromkeys(INCIDENTS.columns)
        | defaults
        | {"incident_id": incident_id}
        | values
    )


def update(update_id: int, day: int, record: dict) -> dict:
    return {
        "update_id": update_id,
        "published_at": datetime(2020, 10, day),
        "withdrawn": False,
        **record,
    }


def withdrawal(update_id: int, day: int, incident_id: int) -> dict:
    return update(update_id, day, {"incident_id": incident_id}) | {"withdrawn": True}


def request(number: str | None, event_time: datetime, **values) -> dict:
    defaults = {
        "received_date": event_time.strftime("%m/%d/%Y"),
        "block": "001XX N ELM ST",
        "district": "001",
    }
    return (
        dict.fromkeys(SERVICE_REQUESTS.columns)
        | defaults
        | {"request_number": number}
        | values
    )


def bar(
    trade_id: int | None, bar_num, profit, month: str = "2015-03", **values
) -> dict:
    base_fields = {
        "trade_id": trade_id,
        "bar_num": str(bar_num),
        "time_stamp": f"{month}-09 10:00:00",
        "side": "long",
    }
    return (
        base_fields | {"profit": str(profit)} | dict.fromkeys(SIGNALS, "1.5") | values
    )


def csv_line(values: Sequence) -> str:
    fields = ["" if value is None else str(value) for value in values]
    return ",".join(
        '"' + field.replace('"', '""') + '"' if set(field) & set(',"\n') else field
        for field in fields
    )


def make_arrow_table(table: Table, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            [(name, _ARROW_TYPES[table.type_of(name)]) for name in table.columns]
        ),
    )


def make_df(spark: SparkSession, table: Table, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def make_df_from_tuples(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    column_names = StructType.fromDDL(schema).names
    return create_local_dataframe(
        spark, (dict(zip(column_names, row)) for row in rows), schema
    )


def write_parquet(path: Path, table: Table, rows: Sequence[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path)
    return str(path)


def write_export(
    path: Path, table: Table, rows: Sequence[dict], header: str | None = None
) -> str:
    lines = [
        header or ",".join(table.columns),
        *(csv_line([row[name] for name in table.columns]) for row in rows),
    ]
    path.write_text("\n".join(lines) + "\n")
    return str(path)


def write_data_dir(data_dir: Path, **rows_by_table: Sequence[dict]) -> str:
    """Write every table to ``data_dir`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for table in TABLES:
        write_parquet(
            Path(table.path(str(data_dir))), table, rows_by_table.get(table.name, [])
        )
    return str(data_dir)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    incidents = [_random_incident(rng, incident_id) for incident_id in range(1, 3001)]
    return {
        "incidents": incidents,
        "incident_lines": _make_edge_case_lines(rng, incidents[:1200]),
        "incident_updates": _make_edge_case_updates(rng, len(incidents)),
        "service_requests": _with_duplicates(
            rng, [_random_request(rng) for _ in range(700)]
        ),
        "trade_bars": _with_duplicates(
            rng, [row for trade_id in range(60) for row in _random_trade(rng, trade_id)]
        ),
    }


def _corrupt_row(rng: random.Random, row: dict, probability: float) -> dict:
    return {
        name: (
            rng.choice(_EDGE_CASE_VALUES[name])
            if name in _EDGE_CASE_VALUES and rng.random() < probability
            else value
        )
        for name, value in row.items()
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + rng.sample(rows, len(rows) // 20)
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates


def _random_location(rng: random.Random) -> dict:
    block = f"{int(rng.expovariate(0.3)):03d}XX N {rng.choice(['ELM', 'OAK'])} ST"
    return {"block": block, "district": rng.choice(["001", "002", "003"])}


def _random_incident(rng: random.Random, incident_id: int) -> dict:
    start, num_days = rng.choice(
        [(datetime(2003, 1, 1), 6500), (datetime(2015, 6, 1), 1900)]
    )
    row = incident(
        incident_id,
        start + timedelta(minutes=rng.randrange(num_days * 24 * 60)),
        case_number=f"C{rng.randrange(20000)}",
        primary_type=rng.choice(
            ["THEFT", "THEFT", "ARSON", "ROBBERY", "ASSAULT", "CRIMINAL SEXUAL ASSAULT"]
        ),
        arrest=rng.choice(["true", "false"]),
        beat=rng.choice(
            ["0111", "0111", "0111", "0211", "1011", "0312", f"{rng.randrange(25):02d}"]
        ),
        x_coordinate=str(int(rng.expovariate(1 / 3000))),
        y_coordinate=str(rng.randrange(6000)),
        **_random_location(rng),
    )
    return _corrupt_row(rng, row, 0.08)


def _random_request(rng: random.Random) -> dict:
    event_time = datetime(2015, 1, 1) + timedelta(days=rng.randrange(1400))
    return _corrupt_row(
        rng,
        request(f"V-{rng.randrange(500)}", event_time, **_random_location(rng)),
        0.08,
    )


def _random_trade(rng: random.Random, trade_id: int) -> list[dict]:
    bar_date, profit, bars = (
        datetime(2013, 5, 1) + timedelta(days=rng.randrange(800)),
        0.0,
        [],
    )
    for bar_num in range(rng.choice([0, 1, 1]), rng.randrange(5, 60)):
        bar_date, profit = (
            bar_date + timedelta(days=2),
            profit + rng.randrange(-12, 13) / 4,
        )
        signals = {
            name: str(round(rng.gauss(profit / 5, 3), 1))
            for name in SIGNALS
            if name != "var45"
        }
        for revision in range(rng.choices([0, 1, 2], [3, 94, 3])[0]):
            bars.append(
                _corrupt_row(
                    rng,
                    bar(
                        trade_id,
                        bar_num,
                        profit + revision,
                        f"{bar_date:%Y-%m}",
                        **signals,
                    ),
                    0.02,
                )
            )
    return bars


def _make_edge_case_updates(rng: random.Random, num_incidents: int) -> list[dict]:
    updates = []
    for update_id in range(600):
        incident_id = num_incidents + rng.randrange(-250, 50)
        day = rng.randrange(1, 5)
        if rng.random() < 0.25:
            updates.append(withdrawal(update_id, day, incident_id))
        else:
            updates.append(update(update_id, day, _random_incident(rng, incident_id)))
    return _with_duplicates(rng, updates)


def _make_edge_case_lines(rng: random.Random, incidents: list[dict]) -> list[dict]:
    lines = [EXPORT_HEADER]
    for row in incidents:
        line = csv_line([row[name] for name in INCIDENTS.columns])
        line_without_id = line.partition(",")[2]
        edge_case_ids = ["", "x1", "-5", " 7", '"77"', "9" * 18, "9" * 19, "ID"]
        malformed_lines = [
            EXPORT_HEADER,
            "",
            line[:40],
            f"{line},extra",
            f'"{line}',
            f'{line}"',
            f'{line}"a"b',
            "," * 18,
        ]
        lines.append(
            line
            if rng.random() < 0.85
            else rng.choice(
                [
                    *malformed_lines,
                    *(f"{raw_id},{line_without_id}" for raw_id in edge_case_ids),
                ]
            )
        )
    lines += lines[5:25]
    line_rows = [
        {
            "line_id": 10 + 2 * index,
            "file_name": f"export_{index // 500}.csv",
            "line_text": text,
        }
        for index, text in enumerate(lines)
    ]
    rng.shuffle(line_rows)
    return line_rows
