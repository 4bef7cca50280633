"""Sample water utility dataset, small enough to calculate expected results by hand."""

from datetime import date, datetime


def make_timestamp(time_str: str, day: int = 1) -> datetime:
    """Return a timestamp for the given time and day in January 2024."""
    return datetime.fromisoformat(f"2024-01-{day:02} {time_str}")


def make_reading(
    point_id: int | None,
    event_time: datetime,
    value: float | None,
    received_at: datetime | None = None,
) -> tuple:
    return (
        point_id,
        event_time,
        None if value is None else float(value),
        received_at or event_time,
    )


AS_OF = make_timestamp("12:00:30")

TABLES = {
    "equipmentinstallation": [(1, "Station A"), (2, "Station B")],
    "pointconfig": [
        (10, "pressure", 1, "pressure"),
        (11, "flow", 1, "flow"),
        (20, "level", 2, "level"),
        (30, "orphan", 9, "pump"),
        (40, "idle", 2, "volume"),
    ],
    "sensor_registry": [
        ("AGUA", "SUB_1", "SEN_10"),
        ("AGUA", "SUB_2", "SEN_10"),
        ("AGUA", "SUB_1", "SEN_11"),
        ("ESGOTO", "SUB_2", "SEN_20"),
        ("agua", "SUB_2", "SEN_20"),
        ("AGUA", "SUB_9", "SEN_30"),
        ("ESGOTO", "SUB_2", "SEN_40"),
        ("AGUA", "SUB_1", "SEN_99"),
    ],
    "measurements": [
        make_reading(10, make_timestamp("10:00:10"), 100),
        make_reading(10, make_timestamp("10:00:30"), -4),
        make_reading(10, make_timestamp("10:01:59"), 6),
        make_reading(10, make_timestamp("10:02:00"), 5),
        make_reading(10, make_timestamp("10:03:00"), None),
        make_reading(11, make_timestamp("11:00:00"), None),
        make_reading(20, make_timestamp("12:00:30"), 7),
        make_reading(20, make_timestamp("12:00:31"), 9),
        make_reading(30, make_timestamp("11:00:00"), 1),
    ],
    "consumption": [
        (datetime(2023, 12, 5), "SUB_1/R01", 120.0, 1.25e7, 4, date(2023, 12, 1)),
        (datetime(2023, 11, 5), "SUB_1/R01", 100.0, 80.5, 4, date(2023, 11, 1)),
        (datetime(2023, 12, 5), "interim", 1.0, 1.0, 1, date(2023, 12, 15)),
    ],
}
