"""Small input tables. All rows, and the corrupted texts in particular, are made up for the tests."""

import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wattloom.sources.tables import SCHEMAS, WEATHER_TABLES, table_path

# Chosen so that the generated timestamps span a leap day, a month boundary and a DST transition.
START = datetime(2024, 2, 24)

# Region codes that differ only in case, padding or Unicode form, or that partition paths or parsers could mangle.
EDGE_CASE_CODES = (
    "",
    " ",
    "007",
    "7",
    "north",
    "NORTH ",
    "a/b=c%20",
    "\xc9",
    "E\N{COMBINING ACUTE ACCENT}",
    "~41",
    "<b>",
)
EDGE_CASE_CODES += ("__HIVE_DEFAULT_PARTITION__",)

INVALID_TIMESTAMPS = (
    None,
    "",
    "  ",
    "Datetime",
    "2024-02-30 00:00:00",
    "2024-03-01 24:00:00",
    "2024-03-01",
    f"{START}\n",
)
INVALID_NUMBERS = (
    None,
    "",
    " ",
    "N/A",
    "NaN",
    "inf",
    "1,204.5",
    "812 MW",
    "1e999",
    "1d",
    "\t5",
    "\N{THAI DIGIT FIVE}",
)
EDGE_CASE_NUMBERS = ("7.", ".5", "+1.2E+03", " 250 ", "-0", "0", "-35.5", "9e4")
NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)

HOLIDAYS = [
    ("2024-02-26", "A"),
    ("2024-02-26", "B"),
    (" 2024-03-04 ", None),
    ("2024-03-13", "C", "local"),
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def timestamp_at(hour: float) -> datetime:
    return START + timedelta(seconds=round(3600 * hour))


def to_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[table_name].split(","))
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def to_spark_df(spark: SparkSession, table_name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table_name, rows), SCHEMAS[table_name])


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables to a directory. Omitted tables are empty, and missing trailing columns are null."""
    data_dir.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            to_arrow_table(table_name, tables.get(table_name, [])),
            table_path(data_dir, table_name),
        )
    return str(data_dir)


def simulate_demand(hour: float, base_load: float, rng: Random) -> float:
    """Return a load value with daily seasonality and a small amount of Gaussian noise."""
    seasonality = 0.2 * math.sin(2 * math.pi * hour / 24) + 0.05 * math.cos(
        2 * math.pi * hour / 12
    )
    return round(base_load * (1 + seasonality + rng.gauss(0, 0.004)), 1)


def make_history_rows(
    hours_by_region: dict[str, list[float]], rng: Random
) -> list[list]:
    row_specs = [
        (region, hour, 300.0 * scale)
        for scale, region in enumerate(hours_by_region, 1)
        for hour in hours_by_region[region]
    ]
    rng.shuffle(row_specs)
    return [
        [
            row_id,
            region,
            timestamp_at(hour),
            simulate_demand(hour, base_load, rng),
            *(round(rng.gauss(mean, 4), 1) for mean in (3, 60, 9)),
        ]
        for row_id, (region, hour, base_load) in enumerate(row_specs)
    ]


def make_trainable_tables() -> dict[str, list]:
    """Build training data with two regular regions, a constant one and several near the minimum series length."""
    series_lengths = {
        "LONG": 1300,
        "MID": 390,
        "FLAT": 45,
        "a/\xc9": 31,
        "007": 14,
        "THIRTEEN": 13,
        "TWELVE": 12,
    }
    rows = make_history_rows(
        {region: list(range(count)) for region, count in series_lengths.items()},
        Random(1),
    )
    for row in rows:
        if row[1] == "FLAT":
            row[3] = 250.0
        elif row[0] % 211 == 0:
            row[3 + row[0] % 4] = NON_FINITE_VALUES[row[0] % 3]
    region_rows = [
        ("LONG", None, "East", 1),
        ("MID", None, "West", 1),
        ("FLAT", None, None, None),
    ]
    return {"load_history": rows, "holidays": HOLIDAYS, "grid_regions": region_rows}


def make_edge_case_tables() -> dict[str, list]:
    """Build all input tables with a skewed region, edge-case region codes, ties, long gaps and unparseable values."""
    rng = Random(7)
    regions = [
        ("HOT", "East", 1),
        ("NORTH", "east", 1),
        ("FLAT", "unknown", 1),
        ("007", None, 2),
        ("7", "", 2),
    ]
    regions += [
        ("", "East", None),
        ("\xc9", "East", 3),
        ("a/b=c%20", "West", 1),
        ("~41", None, 9),
        ("MUTE", "West", 1),
    ]
    return {
        "grid_regions": [
            (region, None, market, station) for region, market, station in regions
        ],
        "holidays": [
            *HOLIDAYS,
            ("2024-02-30",),
            ("03/05/2024",),
            ("2024-03-06 00:00:00",),
            (None,),
        ],
        "load_readings": _make_readings(rng),
        "load_files": _make_files(),
        "load_history": _make_history(rng),
        "load_corrections": _make_corrections(rng),
        "forecast_log": _make_forecasts(rng),
        **{table_name: _make_weather(rng) for table_name in WEATHER_TABLES.values()},
    }


def _shuffle_with_duplicates(rows: list[tuple], rng: Random) -> list[tuple]:
    """Shuffle the rows, prepend sequential IDs and duplicate a random 10% of them."""
    rows_with_ids = [
        (row_id, *row) for row_id, row in enumerate(rng.sample(rows, len(rows)))
    ]
    return rows_with_ids + rng.sample(rows_with_ids, len(rows) // 10)


def _maybe_inject_edge_case(
    rng: Random, probability: float, edge_cases: tuple, default
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_timestamp_string(hour: float, rng: Random) -> str | None:
    return _maybe_inject_edge_case(
        rng,
        0.03,
        INVALID_TIMESTAMPS,
        rng.choice(
            [
                str(timestamp_at(hour)),
                timestamp_at(hour).isoformat(),
                f" {timestamp_at(hour)} ",
            ]
        ),
    )


def _random_number_string(
    value: float, edge_case_rate: float, rng: Random
) -> str | None:
    return _maybe_inject_edge_case(
        rng, edge_case_rate, INVALID_NUMBERS + EDGE_CASE_NUMBERS, str(value)
    )


def _make_readings(rng: Random) -> list[tuple]:
    hours_by_region = {
        "HOT": [*range(500), *(rng.uniform(0, 500) for _ in range(900)), *[410] * 450],
        "NORTH": [*range(20, 200), *range(260, 480), 100, 100.5],
        "FLAT": range(100, 130),
        "BLANK": range(5),
        **{
            code: [index, index + 0.25, index + 3]
            for index, code in enumerate(EDGE_CASE_CODES)
        },
    }

    def make_load_string(region: str, hour: float) -> str | None:
        if (
            region == "BLANK"
            or region == "HOT"
            and (hour < 45 or 100 < hour < 190 or hour > 495)
        ):
            return rng.choice(INVALID_NUMBERS)
        if region == "FLAT" or region == "HOT" and 220 < hour < 320:
            return rng.choice(["250.1", "250.10", "2.501e2"])
        return _random_number_string(simulate_demand(hour, 900, rng), 0.06, rng)

    delay_hours = (0, 0, 0.1, 1, 24, 24.001, 48, 48.001, 200)
    rows = [
        (
            region,
            timestamp_at(hour + rng.choice(delay_hours)),
            _random_timestamp_string(hour, rng),
            make_load_string(region, hour),
        )
        for region in hours_by_region
        for hour in hours_by_region[region]
    ]
    return _shuffle_with_duplicates(
        [
            *rows,
            ("TIMELESS", timestamp_at(3), "noon", "5", "12.5"),
            ("HOT", timestamp_at(0), str(timestamp_at(0)), ""),
        ],
        rng,
    )


def _make_weather(rng: Random) -> list[tuple]:
    hours = [
        *rng.sample(range(520), 300),
        *(rng.uniform(0, 520) for _ in range(60)),
        23,
        23,
        23,
    ]
    return [
        (
            station,
            _random_timestamp_string(hour, rng),
            _random_number_string(round(rng.gauss(8, 6), 1), 0.1, rng),
        )
        for station in (1, 2, 5, None)
        for hour in hours
    ]


def _make_files() -> list[tuple]:
    lines = [f"{timestamp_at(hour)},{1000 + hour}" for hour in range(190, 270)]
    csv_contents = [
        None,
        "",
        "\n\r\n",
        "time,load",
        "time\n" + "\n".join(lines),
        f"time;load\n{timestamp_at(1)};5",
        f'"time,load"\n{timestamp_at(1)},5',
        "\N{ZERO WIDTH NO-BREAK SPACE}\ntime,load\r\n" + "\r\n\r\n".join(lines),
        "a,b,c\n"
        + "\n".join(f"{line}.5,extra" for line in reversed(lines))
        + f"\na,b,c\n{timestamp_at(201)},7\n2024-03-0",
        f',\n"{timestamp_at(700)}","12.5"\n"x,""y""",3\n{timestamp_at(701)},"1,204.5"\n{timestamp_at(702)}\n,4\n \n{timestamp_at(703)}, 8 ,',
    ]
    files = [
        (region, "load.csv", timestamp_at(600), content)
        for region in ("NORTH", "FILED")
        for content in csv_contents
    ]
    return [
        (file_id, *file)
        for file_id, file in enumerate(
            [*files, ("NORTH", "late.csv", timestamp_at(1), csv_contents[7])]
        )
    ]


def _make_history(rng: Random) -> list[list]:
    hours_by_region = {
        "HOT": [*range(900), *[300] * 220, 5.5, 6.5, 29.5, 899],
        "NORTH": [hour for hour in range(390) if hour % 97 != 60],
        "FLAT": list(range(40)),
        "BLANK": list(range(35)),
        **{
            code: list(range(count))
            for code, count in zip(
                EDGE_CASE_CODES, (1, 2, 12, 13, 14, 24, 25, 26, 31, 3, 3, 3)
            )
        },
    }
    rows = make_history_rows(hours_by_region, rng)
    for row in rows:
        row[3:] = [
            _maybe_inject_edge_case(rng, 0.02, NON_FINITE_VALUES, value)
            for value in row[3:]
        ]
        if (
            row[1] == "BLANK"
            or row[1] == "HOT"
            and (
                row[2] < timestamp_at(205)
                or timestamp_at(400) < row[2] < timestamp_at(620)
            )
        ):
            row[3] = rng.choice(NON_FINITE_VALUES)
        if row[1] == "FLAT":
            row[3:6] = [250.1, -0.5, None]
    return rows


def _make_corrections(rng: Random) -> list[tuple]:
    rows = [
        (
            rng.choice(["HOT", "HOT", "NORTH", "\xc9", "007", "NEW"]),
            timestamp_at(rng.choice([0, 1, 5.5, 300, 301, 700, 2000])),
            timestamp_at(rng.choice([3000, 3001])),
            rng.choice(["set", "set", "delete", "SET", "review", None]),
            _maybe_inject_edge_case(
                rng, 0.2, NON_FINITE_VALUES, float(rng.randrange(900))
            ),
        )
        for _ in range(120)
    ]
    return _shuffle_with_duplicates(
        [*rows, ("", timestamp_at(0), timestamp_at(3000), "delete")], rng
    )


def _make_forecasts(rng: Random) -> list[tuple]:
    hot_region_hours = [*range(200, 900), *[700] * 100]
    hours_by_region = {
        "HOT": hot_region_hours,
        "NORTH": range(300, 400),
        "FLAT": range(40),
        "007": [3],
        "NEW": [1],
    }
    rows = []
    for region in hours_by_region:
        for hour in hours_by_region[region]:
            tied_forecast = (
                250.1 if region == "FLAT" else simulate_demand(hour, 310, rng)
            )
            rows += [
                (
                    region,
                    model_name,
                    timestamp_at(hour),
                    timestamp_at(hour - 1),
                    tied_forecast,
                )
                for model_name in ("twin", "Twin")
            ]
            for lead_hours in rng.choices([-1, 0, 2, 2], k=2):
                value = _maybe_inject_edge_case(
                    rng, 0.05, NON_FINITE_VALUES, simulate_demand(hour, 290, rng)
                )
                rows.append(
                    (
                        region,
                        "<other>",
                        timestamp_at(hour),
                        timestamp_at(hour - lead_hours),
                        value,
                    )
                )
    return _shuffle_with_duplicates(rows, rng)
