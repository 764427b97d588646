"""Tests for timestamp parsing, bucketing and label formatting."""

from datetime import datetime, timedelta
from functools import partial
from zoneinfo import ZoneInfo

import pytest

from postpulse.functions import times
from postpulse.operators.posts import earliest_open_hour
from tests.support import apply_column_function, at, to_epoch_seconds


def test_parse_post_time_applies_utc_offset_and_ignores_weekday(spark):
    inputs = [
        "Mon Nov 03 22:05:59 +0200 2025",
        "Sat Dec 31 23:00:00 -0930 2025",
        "just now",
        None,
    ]
    expected = [at("2025-11-03 20:05:59"), at("2026-01-01 08:30"), None, None]
    assert (
        apply_column_function(spark, times.parse_post_time, "string", inputs)
        == expected
    )


def test_archive_timestamps_round_trip_across_session_dst_transitions(spark):
    timestamps = [
        at(f"2025-{day} 0{hour}:30") for day in ("03-09", "11-02") for hour in range(8)
    ]
    formatted = apply_column_function(
        spark, times.format_archive_time, "timestamp", [*timestamps, None]
    )
    assert formatted == [*(dt.isoformat() for dt in timestamps), None]
    assert apply_column_function(
        spark, times.parse_archive_time, "string", formatted
    ) == [*timestamps, None]


def test_floor_and_ceil_handle_timestamps_before_and_after_epoch(spark):
    inputs = ("1969-12-31 23:59:59.5", "2025-11-03 22:10", "2025-11-03 22:10:00.000001")
    timestamps = list(map(at, inputs))
    expected_floors = [
        at("1969-12-31 23:59"),
        at("2025-11-03 22:10"),
        at("2025-11-03 22:10"),
    ]
    expected_ceilings = [
        at("1970-01-01 00:00"),
        at("2025-11-03 22:10"),
        at("2025-11-03 22:20"),
    ]
    ceil_fn = partial(times.ceil_time, period=timedelta(minutes=10))
    assert (
        apply_column_function(spark, times.floor_minute, "timestamp", timestamps)
        == expected_floors
    )
    assert (
        apply_column_function(spark, ceil_fn, "timestamp", timestamps)
        == expected_ceilings
    )


@pytest.mark.parametrize("width", times.BUCKET_WIDTHS)
@pytest.mark.parametrize(
    "zone", ["UTC", "America/Chicago", "Asia/Kathmandu", "Australia/Lord_Howe"]
)
def test_bucket_start_aligns_to_latest_local_time_boundary(spark, zone, width):
    def find_bucket_start(dt):
        while True:
            local_time = dt.astimezone(ZoneInfo(zone))
            if (local_time.hour * 3600 + local_time.minute * 60) % times.BUCKET_WIDTHS[
                width
            ] == 0:
                return int(dt.timestamp())
            dt -= timedelta(minutes=1)

    dst_transitions = ("2025-03-09", "2025-04-05", "2025-10-04", "2025-11-02")
    timestamps = [
        at(day) + timedelta(minutes=7 * n)
        for day in dst_transitions
        for n in range(300)
    ]
    bucket_fn = partial(times.bucket_start, width=width, zone=zone)
    assert apply_column_function(spark, bucket_fn, "timestamp", timestamps) == list(
        map(find_bucket_start, timestamps)
    )


def test_range_labels_format_noon_and_midnight(spark):
    bucket_starts = [
        to_epoch_seconds("2025-11-03 11:00"),
        to_epoch_seconds("2025-11-03 23:00"),
    ]
    assert apply_column_function(
        spark, lambda ts: times.range_labels(ts)["date_range"], "bigint", bucket_starts
    ) == [
        "03-Nov-2025 11:00AM - 03-Nov-2025 12:00PM",
        "03-Nov-2025 11:00PM - 04-Nov-2025 12:00AM",
    ]


@pytest.mark.parametrize("clock, first", [("12:00", "09:00"), ("12:00:01", "10:00")])
def test_lookback_start_rounds_up_to_whole_hour(clock, first):
    assert earliest_open_hour(at(f"2025-11-03 {clock}")) == to_epoch_seconds(
        f"2025-11-03 {first}"
    )


def test_earliest_open_hour_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        earliest_open_hour(datetime(2025, 11, 3))
