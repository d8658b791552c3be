"""Convert promotion events to maps for schemaless consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.operators.records import to_maps
from weirline.schemas import MARKETING_EVENTS, SEQ
from weirline.sinks.files import save
from weirline.sources.tables import Source, load
from weirline.storage import Folder

_EVENT_COLUMNS = ("user_id", "behavior", "channel", "ts")


def load_event_maps(spark: SparkSession, source: Source) -> DataFrame:
    """Load each event as ``seq`` and ``entries``, a map of its non-null columns as strings."""
    return to_maps(load(spark, source, MARKETING_EVENTS), _EVENT_COLUMNS, "entries")


def rows_to_maps(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Convert each event to a map of column names to strings and return one row per map entry.

    If ``output`` is set, the maps are also written to ``maps`` as a map column, one row per event.
    """
    maps = load_event_maps(spark, source)
    if output:
        maps = save(maps, Folder(spark, output) / "maps")
    return maps.select(SEQ, F.explode("entries").alias("entry_name", "entry_value"))
