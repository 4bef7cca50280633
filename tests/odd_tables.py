"""Synthetic test tables for a small water utility, covering every edge case the schemas allow."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from penstock import schemas
from penstock.functions.times import DAY, HOUR, MICROSECOND, MINUTE, SECOND
from penstock.plans.defaults import RUN_TIME

SCHEMAS = {
    "measurements": schemas.MEASUREMENTS,
    "pointconfig": schemas.POINTS,
    "equipmentinstallation": schemas.EQUIPMENT,
    "sensor_registry": schemas.REGISTRY,
    "sensor_removed": schemas.REGISTRY,
    "registry_files": schemas.REGISTRY_FILES,
    "consumption": schemas.CONSUMPTION,
    "consumption_requests": schemas.CONSUMPTION_REQUESTS,
    "extract_requests": schemas.EXTRACT_REQUESTS,
    "export_runs": schemas.EXPORT_RUNS,
    "incidents": schemas.INCIDENTS,
}

LARGEST_ID = 2**63 - 1
HOT_POINT_ID = 1
VALID_COUNTER_ID = 31
RECENT = datetime(2024, 3, 2, 20)

TEXTS = [
    None,
    "",
    " ",
    " padded ",
    "a;b",
    'say "hi"',
    '"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "return\r",
    "\ufeffmark",
    "#hash",
    "NULL",
    "nan",
    "Zebra",
    "zebra",
    "ação",
    "～",
    "\U0001f6b0",
    "long" * 9000,
]
NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    0.0,
    -3.5,
    -9999.0,
    65535.0,
    2.0**-12,
    2.0**-20,
    2.0**24,
]
MONTH_TEXTS = [
    *(
        None,
        "",
        " ",
        "2/2024",
        "02/2024",
        " 02/2024",
        "02/2024\n",
        "13/2024",
        "0/2024",
        "1/0000",
        "2/24",
        "٢/2024",
    ),
    *(
        "15/02/2024",
        "1/1/2024",
        "29/02/2023",
        "29/02/2024",
        "31/4/2024",
        "2023-12-01",
        "2023-11-1 7:5:0",
        "2024-01",
    ),
    *(
        "2023-10-01 24:00:00",
        "2023-10-01 23:59:60",
        "2023-10-01T00:00:00",
        "2023-10-01 ",
        "20231001",
        "last month",
    ),
]
LIST_TEXTS = [
    None,
    "",
    "\ufeff\r\n\n",
    "type;Subnet;Sensor",
    "tipo;Subnet;Sensor\n",
    "type,Subnet,Sensor\nAGUA,SUB_1,SEN_1",
    "type;Sensor\nAGUA;SEN_1\n",
    "type;Subnet;Sensor\n;;\n \n",
    "\ufefftype;Subnet;Sensor\r\nAGUA;SUB_1;SEN_1\r\n\r\nAGUA;SUB_1;SEN_1\r\nESGOTO;SUB_2;SEN_2",
    '\n"Sensor";note;type;Subnet\nSEN_1;"a;b ""c""";AGUA;SUB_1\n" SEN_3";;AGUA;"SUB;3";extra\nSEN_4\n"";x;AGUA;S\n',
    "type;Subnet;Sensor\nESGOTO;SUB_2;SEN_2\nAGUA;SUB_9;SEN_9\n",
]


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    """Write every input table as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        records = [dict(zip(schema.names, row)) for row in rows.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    kinds = [
        "pressure",
        "flow",
        "flow",
        "pressure",
        "level",
        "volume",
        "pump",
        "battery",
        None,
        "Flow",
    ]
    point_ids = [*range(1, 21), 0, -5, LARGEST_ID]
    equipment_ids = [
        1,
        1,
        1,
        1,
        2,
        2,
        2,
        2,
        2,
        2,
        3,
        3,
        3,
        77,
        3,
        None,
        3,
        3,
        4,
        4,
        4,
        4,
        4,
    ]
    points = [
        (point_id, TEXTS[i % len(TEXTS)], equipment_ids[i], kinds[i % len(kinds)])
        for i, point_id in enumerate(point_ids)
    ]
    registry = _registry(rng, point_ids)
    runs = _make_export_runs(rng)
    return {
        "measurements": _make_measurements(rng, points, runs),
        "pointconfig": [
            *points,
            (30, "silent", 5, "flow"),
            (VALID_COUNTER_ID, "counter", 1, "volume"),
        ],
        "equipmentinstallation": [
            (1, "a;b"),
            (2, None),
            (3, ""),
            (4, 'say "hi"'),
            (5, "idle"),
        ],
        "sensor_registry": registry,
        "sensor_removed": [
            *rng.choices(registry, k=20),
            ("AGUA", None, "SEN_019"),
            ("agua", "S", "SEN_20"),
        ],
        "registry_files": [
            (
                file_id,
                rng.choice("aab"),
                RECENT + rng.randrange(20) * 20 * MINUTE,
                *rng.choices(LIST_TEXTS, k=2),
            )
            for file_id in rng.sample(range(-50, 500), 120)
        ],
        "consumption": _make_consumption(rng),
        "consumption_requests": [
            (i, datetime(2024, 1 + i % 3, 29), text)
            for i, text in enumerate(MONTH_TEXTS * 2)
        ],
        "extract_requests": _make_extract_requests(rng, point_ids),
        "export_runs": runs,
        "incidents": [
            (1, 1, datetime(2024, 1, 5), datetime(2024, 1, 9), "burst"),
            (2, 1, datetime(2024, 1, 5), None, None),
            (3, None, RECENT, None, "burst"),
            (4, 2, RECENT, RECENT - 3 * DAY, "blockage"),
            (5, 3, datetime(2024, 2, 20, 23), datetime(9999, 1, 1), "blockage"),
            (6, 2, RECENT + DAY, None, "blockage"),
        ],
    }


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a random timestamp in the last days of the data, usually on or next to a bucket boundary."""
    granularity = rng.choice([SECOND, 2 * MINUTE, 30 * MINUTE, HOUR, HOUR])
    return (
        RECENT
        + rng.randrange(66 * HOUR // granularity) * granularity
        + rng.choice([0, 0, 0, 1, -1]) * MICROSECOND
    )


def _make_measurements(
    rng: random.Random, points: list[tuple], runs: list[tuple]
) -> list[tuple]:
    boundary_times = [
        *(
            datetime(1969, 12, 31, 23, 59, 59, 5),
            datetime(2000, 1, 1),
            datetime(2018, 11, 4, 3),
            datetime(2036, 2, 7),
        ),
        *(
            datetime(2022, 1, 1),
            datetime(2024, 1, 30),
            datetime(2024, 1, 31),
            datetime(2024, 3, 30),
        ),
        *(datetime(2024, 3, 10, 0, 30), RUN_TIME, RUN_TIME - 2 * HOUR),
        *(
            bound
            for _, started_at, _, _ in runs[:4]
            for bound in (started_at, started_at.replace(microsecond=0) - 2 * HOUR)
        ),
    ]
    delays = [
        timedelta(0),
        SECOND,
        SECOND,
        MINUTE,
        40 * MINUTE,
        2 * HOUR,
        2 * HOUR + MICROSECOND,
        3 * DAY,
    ]
    delays = [*delays * 3, -MICROSECOND, -HOUR, -HOUR - MICROSECOND]

    def generate_value(kind: str | None, time: datetime) -> float | None:
        if rng.random() < 0.08:
            return rng.choice(NUMBERS)
        if kind == "pump":
            return float(time.hour % 9 > 2 or rng.random() < 0.2)
        if kind == "level" and time > RECENT + 20 * HOUR:
            return 1.5
        return 12 + (time > datetime(2024, 1, 20)) * 2 + rng.randrange(-20, 21) / 4

    rows = []
    for point_id, _, _, kind in [*points, (None,) * 4, (404, None, None, None)]:
        times = [_random_timestamp(rng) for _ in range(150)]
        times += [
            datetime(2024, 1, 1, 3) + day * DAY
            for day in range(0, 60, rng.choice([1, 2]))
        ]
        times += [
            rng.choice(boundary_times) + rng.choice([0, 0, 1, -1]) * MICROSECOND
            for _ in range(25)
        ]
        times += [
            rng.choice(runs)[1] - 2 * HOUR + rng.randint(-3, 3) * 20 * SECOND
            for _ in range(60)
        ]
        if point_id == HOT_POINT_ID:
            times += [RUN_TIME - rng.randrange(30 * 3600) * SECOND for _ in range(1500)]
        rows += [
            (point_id, time, generate_value(kind, time), time + rng.choice(delays))
            for time in times
        ]
    rows += [(HOT_POINT_ID, RUN_TIME - HOUR, 9.0, RUN_TIME - HOUR)] * 1500
    rows += [
        (VALID_COUNTER_ID, RECENT + i * HOUR, 90.0 * i, RECENT + i * HOUR)
        for i in range(64)
    ]
    rng.shuffle(rows)
    return rows


def _registry(rng: random.Random, point_ids: list[int]) -> list[tuple]:
    label_formats = ["SEN_{}", "SEN_{}", "{}", " SEN_00{} ", "SEN_SEN_{}", "{}SEN_"]
    rows = [
        (
            rng.choice(schemas.NETWORKS),
            rng.choice(["S", "S", "s", "S ", "", "É", None]),
            label_format.format(point_id),
        )
        for point_id in [*point_ids, 30]
        if point_id not in (19, 20)
        for label_format in rng.choices(label_formats, k=rng.randint(1, 4))
    ]
    invalid_labels = [
        None,
        "",
        "SEN_",
        "sen_19",
        "SEN_19\n",
        "\t19",
        "+19",
        "19.0",
        "1 9",
        "١٩",
        f"SEN_{LARGEST_ID + 1}",
    ]
    rows += [("AGUA", "S", label) for label in invalid_labels]
    rows += [(network, None, "SEN_20") for network in (None, "agua", "AGUA ", "ÁGUA")]
    subnet_chain = ["S", *(f"C{number}" for number in rng.sample(range(100), 13))]
    rows += [
        ("AGUA", subnet, f"SEN_{1000 + i + offset}")
        for i, subnet in enumerate(subnet_chain)
        for offset in (0, 1)
    ]
    return [*rows, *rows[:5], ("AGUA", "S", "SEN_2"), ("ESGOTO", "island", "SEN_404")]


def _make_export_runs(rng: random.Random) -> list[tuple]:
    start_times = [
        RECENT + i * 30 * MINUTE + rng.choice([0, 30, 61.25]) * SECOND
        for i in range(125)
        if i % 40 < 32
    ]
    runs = [
        (started_at, rng.choice([2] * 8 + [0, 7, -1]), rng.random() > 0.15)
        for started_at in start_times + start_times[:9]
    ]
    runs.append((datetime(2024, 1, 20, 3), 10**7, True))
    return [
        (run_id, *run)
        for run_id, run in zip(rng.sample(range(-20, 500), len(runs)), runs)
    ]


def _make_consumption(rng: random.Random) -> list[tuple]:
    months = [
        date(year, month, 1) for year in range(2021, 2025) for month in range(1, 13)
    ][:39]
    rows = [
        (
            datetime.combine(month, datetime.min.time()),
            tag,
            rng.randrange(400) / 4,
            8.5,
            3,
            month,
        )
        for tag in ["S/R1", "S/R2/x", "S", "s/R1", "/R1"]
        for month in months
        if rng.random() < 0.9
    ]
    times = [
        None,
        datetime(2024, 2, 1),
        datetime(2024, 3, 10, 0, 30, 0, 120000),
        datetime(1500, 1, 1, 0, 0, 0, 1),
    ]
    dates = [None, date(2024, 2, 15), *months[-4:], months[-2]]
    column_values = [
        times,
        TEXTS,
        NUMBERS,
        [*NUMBERS, 0.1],
        [None, 0, -1, 7, 2**40],
        dates,
    ]
    rows += [tuple(map(rng.choice, column_values)) for _ in range(400)]
    rows += [(None, tag, 1.0, 1e300, LARGEST_ID, date(2020, 6, 1)) for tag in "xy"]
    return rows + rows[::7]


def _make_extract_requests(rng: random.Random, point_ids: list[int]) -> list[tuple]:
    rows = []
    full_range = (datetime(1960, 1, 1), datetime(2040, 1, 1))
    for request_id in range(90):
        start, end = sorted([_random_timestamp(rng), _random_timestamp(rng)])
        edge_case_ranges = [
            (end, start),
            (start, start),
            (None, end),
            (start, None),
            full_range,
        ]
        bounds = rng.choice(
            [(start, end)] * 8
            + edge_case_ranges
            + [(end - days * DAY, end) for days in (30.5, 31, 60)]
        )
        bucket_width = rng.choice([None, 1, 2, 7, 60, 1440, 10080, 0, -2, 2**31 - 1])
        equipment_id = rng.choice([None, None, 1, 3, 77])
        point_id = rng.choice([None] * 20 + [HOT_POINT_ID] * 9 + point_ids)
        rows.append((request_id, equipment_id, point_id, *bounds, bucket_width))
    return rows
