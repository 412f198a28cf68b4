import datetime as dt

import pytest
from pyspark.sql import functions as F

from loadwright.functions import floor_time, truncate_fraction, week_start, week_start_date
from loadwright.functions.status import status_label
from loadwright.functions.text import message_signature
from loadwright.functions.time import as_event_time, from_event_time


@pytest.mark.parametrize(
    "as_of,expected",
    [
        (dt.datetime(2024, 1, 7, 0, 0), dt.datetime(2024, 1, 7)),
        (dt.datetime(2024, 1, 6, 23, 59), dt.datetime(2023, 12, 31)),
        (dt.datetime(2024, 1, 10, 12, 0), dt.datetime(2024, 1, 7)),
        (dt.date(2026, 12, 31), dt.datetime(2026, 12, 27)),
    ],
)
def test_week_starts_on_sunday(as_of, expected):
    assert week_start(as_of) == expected


def test_column_time_helpers(spark):
    df = spark.createDataFrame([("2024-01-06 23:59:59.987654",), ("1969-12-31 23:30:00.5",)], "t string").select(
        F.col("t").cast("timestamp_ntz").alias("t")
    )
    rows = df.select(
        truncate_fraction("t", 3).alias("ms"),
        floor_time("t", 3600).alias("hour"),
        week_start_date("t").alias("week"),
        from_event_time(as_event_time("t")).alias("back"),
        "t",
    ).collect()
    assert rows[0].ms == dt.datetime(2024, 1, 6, 23, 59, 59, 987000)
    assert rows[0].hour == dt.datetime(2024, 1, 6, 23, 0)
    assert rows[0].week == dt.date(2023, 12, 31)
    assert rows[1].ms == dt.datetime(1969, 12, 31, 23, 30, 0, 500000)
    assert rows[1].hour == dt.datetime(1969, 12, 31, 23, 0)
    assert all(r.back == r.t for r in rows)


def test_event_time_ignores_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.createDataFrame([("2026-11-01 01:30:00",)], "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
        row = df.select(F.window(as_event_time("t"), "1 hour").start.alias("w")).select(from_event_time("w").alias("w")).first()
        assert row.w == dt.datetime(2026, 11, 1, 1, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_status_labels_and_signatures(spark):
    df = spark.createDataFrame([(7, "  Step 12 failed at 10:45\r\nstack 99"), (10, None), (None, "\t")], "s int, m string")
    rows = df.select(status_label("s").alias("label"), message_signature("m").alias("sig")).collect()
    assert [r.label for r in rows] == ["Succeeded", None, None]
    assert [r.sig for r in rows] == ["step # failed at #:#", None, ""]
