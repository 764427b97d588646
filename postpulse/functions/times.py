"""Timestamp parsing, bucketing and formatting, independent of the session time zone.

A bucket is identified by ``ts``, its start time in epoch seconds.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The supported bucket widths, in seconds.
BUCKET_WIDTHS = {"10m": 10 * MINUTE, "1h": HOUR, "12h": 12 * HOUR}

# Timestamp formats for the archive (2025-11-03T22:05:00+00:00) and labels (03-Nov-2025 10:00PM).
ARCHIVE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssxxx"
LABEL_FORMAT = "dd-MMM-yyyy hh:mma"

# Spark's parser is case-insensitive and accepts other variants, so validate the exact format first.
_FEED_TIME_PATTERN = (
    r"^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d"
    r" [+-](?:[01]\d|2[0-3])[0-5]\d (?!0000)\d{4}\z"
)
_ARCHIVE_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\+00:00\z"


def parse_post_time(text: Column) -> Column:
    """The instant that ``Mon Nov 03 22:05:59 +0200 2025`` names; null for anything else.

    The offset is applied, and the weekday need not match the date.
    """
    month_day_time = F.substring(text, 5, 16)
    year = F.substring(text, 27, 4)
    local_as_utc = F.try_to_timestamp(
        F.concat(month_day_time, year, F.lit("Z")), F.lit("MMM dd HH:mm:ss yyyyX")
    )
    # Apply the offset manually because Spark's parser rejects offsets beyond 18 hours.
    hours, minutes = (F.substring(text, start, 2).try_cast("int") for start in (22, 24))
    sign = F.when(F.substring(text, 21, 1) == "-", -1).otherwise(1)
    epoch_seconds = F.unix_seconds(local_as_utc) - sign * (
        hours * HOUR + minutes * MINUTE
    )
    return F.when(text.rlike(_FEED_TIME_PATTERN), F.timestamp_seconds(epoch_seconds))


def parse_archive_time(text: Column) -> Column:
    """The instant that ``2025-11-03T22:05:00+00:00`` names; null for anything else."""
    return F.when(text.rlike(_ARCHIVE_TIME_PATTERN), text.try_cast("timestamp"))


def format_archive_time(time: Column) -> Column:
    """Format a timestamp in UTC using the archive format."""
    return _format_in_zone(time, ARCHIVE_TIME_FORMAT, "UTC")


def floor_minute(time: Column) -> Column:
    """Truncate a timestamp to the minute."""
    return F.timestamp_seconds(floor_to(F.unix_seconds(time), MINUTE))


def ceil_time(time: Column, period: timedelta) -> Column:
    """Round a timestamp up to the nearest multiple of ``period``."""
    return F.timestamp_micros(
        -floor_to(-F.unix_micros(time), period // timedelta(microseconds=1))
    )


def floor_to(number: Column, step: Column | int) -> Column:
    """Round a number down to the nearest multiple of ``step``."""
    return number - F.pmod(number, step)


def utc_date(time: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / DAY).cast("int"))


def seconds(duration: timedelta) -> int:
    """Convert a duration to whole seconds."""
    return duration // timedelta(seconds=1)


def width_seconds(width: str) -> int:
    """Convert a named bucket width to seconds."""
    if width not in BUCKET_WIDTHS:
        raise ValueError(
            f"unknown bucket width {width!r}; choose from {', '.join(BUCKET_WIDTHS)}"
        )
    return BUCKET_WIDTHS[width]


def bucket_start(time: Column, width: str = "1h", zone: str = "UTC") -> Column:
    """Return the ``ts`` of the bucket containing a timestamp, aligned to local time in ``zone``.

    The repeated hour at the end of daylight saving time produces two hourly buckets.
    """
    length = width_seconds(width)
    if zone == "UTC":
        return floor_to(F.unix_seconds(time), length)

    def to_local_seconds(epoch_seconds: Column) -> Column:
        return F.unix_seconds(
            F.from_utc_timestamp(F.timestamp_seconds(epoch_seconds), zone)
        )

    def align_to_bucket(epoch_seconds: Column) -> Column:
        return epoch_seconds - F.pmod(to_local_seconds(epoch_seconds), length)

    if length > HOUR:
        local_start = F.timestamp_seconds(
            floor_to(to_local_seconds(F.unix_seconds(time)), length)
        )
        return F.unix_seconds(F.to_utc_timestamp(local_start, zone))
    # The second alignment only matters when the first crosses a 30-minute UTC offset change.
    return align_to_bucket(align_to_bucket(F.unix_seconds(time)))


def bucket_length(ts: Column, width: str = "1h", zone: str = "UTC") -> Column:
    """Return a bucket's duration in seconds, accounting for UTC offset changes such as DST."""
    time_in_next_bucket = F.timestamp_seconds(ts + width_seconds(width) * 3 // 2)
    return bucket_start(time_in_next_bucket, width, zone) - ts


def range_labels(
    ts: Column, length: Column | int = HOUR, zone: str = "UTC"
) -> dict[str, Column]:
    """Return the range, start and end labels for a bucket of ``length`` seconds."""
    start = _format_in_zone(F.timestamp_seconds(ts), LABEL_FORMAT, zone)
    end = _format_in_zone(F.timestamp_seconds(ts + length), LABEL_FORMAT, zone)
    return {
        "date_range": F.concat(start, F.lit(" - "), end),
        "drange_low": start,
        "drange_top": end,
    }


def _format_in_zone(time: Column, pattern: str, zone: str) -> Column:
    # date_format always uses the session time zone, whereas to_csv accepts one as an option.
    formatted = F.to_csv(F.struct(time), {"timestampFormat": pattern, "timeZone": zone})
    return F.when(time.isNotNull(), formatted)
