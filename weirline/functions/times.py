"""Times and durations. Operators use epoch milliseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = 1
SECOND = 1000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Inclusive bounds of the valid timestamp range, years 1 to 9999.
_MIN_TIMESTAMP_MS = -62_135_596_800_000
_MAX_TIMESTAMP_MS = 253_402_300_799_999
# Sentinels outside the valid range, with headroom to add or subtract a duration without overflow.
NEG_INFINITY_MS = -(2**62)
POS_INFINITY_MS = 2**62


def epoch_ms(column: Column | str, unit_ms: int = MILLISECOND) -> Column:
    """Convert an epoch time in units of ``unit_ms`` to epoch milliseconds.

    Values outside the years 1 to 9999 are invalid and become null, so that one corrupt
    row can neither overflow window arithmetic nor close every window.
    """
    value = F.col(column) if isinstance(column, str) else column
    return F.when(
        value.between(_MIN_TIMESTAMP_MS // unit_ms, _MAX_TIMESTAMP_MS // unit_ms),
        value * unit_ms,
    )


def event_time(column: str, unit_ms: int = MILLISECOND) -> Column:
    """Convert an epoch time in units of ``unit_ms`` to a timestamp."""
    return F.timestamp_millis(epoch_ms(column, unit_ms))


def floor_to(time_ms: Column, step_ms: int, offset_ms: int = 0) -> Column:
    """Round ``time_ms`` down to the nearest boundary of the form ``n * step_ms + offset_ms``."""
    shifted = time_ms - offset_ms if offset_ms % step_ms else time_ms
    return time_ms - F.pmod(shifted, F.lit(step_ms))


def format_time(time_ms: Column, pattern: str, time_zone: str = "UTC") -> Column:
    """Format epoch milliseconds with a Spark datetime pattern in the given time zone."""
    # Unlike date_format, the JSON writer accepts a time zone option.
    json_text = F.to_json(
        F.struct(F.timestamp_millis(time_ms).alias("time")),
        {"timestampFormat": pattern, "timeZone": time_zone},
    )
    return F.get_json_object(json_text, "$.time")


def parse_log_time(text: Column, time_zone: str = "UTC") -> Column:
    """Strictly parse ``dd/MM/yyyy:HH:mm:ss`` to epoch milliseconds, or null if invalid."""
    day, month, year, hour, minute, second = (
        F.substring(text, start, length).cast("int")
        for start, length in ((1, 2), (4, 2), (7, 4), (12, 2), (15, 2), (18, 2))
    )
    return F.when(
        text.rlike(r"\A\d\d/\d\d/\d{4}:\d\d:\d\d:[0-5]\d\z"),
        F.unix_millis(
            F.try_make_timestamp(
                year, month, day, hour, minute, second, F.lit(time_zone)
            )
        ),
    )
