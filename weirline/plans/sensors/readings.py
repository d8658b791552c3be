"""Shared constants, loaders and column helpers for the sensor jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.functions.times import epoch_ms
from weirline.schemas import BIGINT, DOUBLE, SENSOR_READINGS, SEQ, STRING, make_schema
from weirline.sources.tables import Source, load
from weirline.streaming.job import StreamJob

# Readings strictly above this temperature are classified as high.
HIGH_TEMPERATURE = 37.0
# A change of strictly more than this many degrees is a jump.
JUMP_THRESHOLD_DEGREES = 2.0

SENSOR_KEYS = ("id",)
READINGS_SCHEMA = make_schema(seq=BIGINT, id=STRING, ts=BIGINT, temperature=DOUBLE)


def load_readings(
    spark: SparkSession, source: Source, *required_cols: str
) -> DataFrame:
    """Load the readings table, dropping rows with a null in any of ``required_cols``."""
    return load(spark, source, SENSOR_READINGS).filter(all_not_null(*required_cols))


def load_temperature_stream(
    job: StreamJob, source: Source, *extra_cols: str
) -> DataFrame:
    """Stream readings with a non-null id and temperature, also selecting any ``extra_cols``."""
    readings = job.log(source, SENSOR_READINGS).filter(
        all_not_null("id", "temperature")
    )
    return readings.select(SEQ, "id", "temperature", *extra_cols)


def all_not_null(*columns: str) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns) or "true")


def time_ms() -> Column:
    """Return a reading's event time in epoch milliseconds."""
    return epoch_ms("ts")


def arrival_ms() -> Column:
    """Return the time the collector received a reading, in epoch milliseconds."""
    return epoch_ms("arrival_ms")
