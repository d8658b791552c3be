"""Jobs that use user-defined functions: registered UDFs, and a mapper with a per-task resource.

Registered functions remain available in the session for later queries. A job calls its function
through SQL if ``sql`` is true, and through the DataFrame API otherwise.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from weirline.functions.hashing import hash_code_sql
from weirline.functions.named import register_scalar, register_table_function
from weirline.operators.callbacks import map_in_tasks
from weirline.plans.sensors.readings import load_readings
from weirline.schemas import BIGINT, INT, SEQ, STRING, make_schema
from weirline.sources.tables import Source

HASH_CODE_QUERY = "SELECT seq, id, ts, hash_code(id) AS hash_code FROM {readings}"

SPLIT_ID_QUERY = (
    "SELECT seq, id, ts, location_no, area_no FROM {readings}, LATERAL split_id(id)"
)


def hash_code(
    spark: SparkSession, source: Source, *, factor: int = 13, sql: bool = False
) -> DataFrame:
    """Register the scalar function ``hash_code`` and apply it to each reading's id.

    The hash is Java's ``String.hashCode`` times ``factor``, for compatibility with JVM programs.
    """
    hash_udf = register_scalar(
        spark, "hash_code", "text STRING", "INT", hash_code_sql("text", factor)
    )
    readings = load_readings(spark, source)
    if sql:
        return spark.sql(HASH_CODE_QUERY, readings=readings)
    return readings.select(SEQ, "id", "ts", hash_udf("id").alias("hash_code"))


def split_id(
    spark: SparkSession, source: Source, *, position: int = 2, sql: bool = False
) -> DataFrame:
    """Register the table function ``split_id`` and lateral join each reading with its output.

    The function splits an id after ``position`` characters into ``location_no`` and ``area_no``. A
    null id produces no row.
    """
    if position < 0:
        raise ValueError("the position must not be negative")
    split_exprs = f"left(text, {position}) AS location_no, substring(text, {position + 1}) AS area_no"
    join_lateral = register_table_function(
        spark,
        "split_id",
        parameters="text STRING",
        columns="location_no STRING, area_no STRING",
        rows=f"CASE WHEN text IS NOT NULL THEN array(struct({split_exprs})) END",
    )
    readings = load_readings(spark, source).select(SEQ, "id", "ts")
    if sql:
        return spark.sql(SPLIT_ID_QUERY, readings=readings)
    return join_lateral(readings, "id")


def _open_task_log(task_index: int) -> logging.Logger:
    log = logging.getLogger(f"weirline.task.{task_index}")
    log.info("opened")
    return log


def _close_task_log(log: logging.Logger) -> None:
    log.info("closed")


def map_with_context(
    spark: SparkSession,
    source: Source,
    *,
    setup: Callable[[int], Any] = _open_task_log,
    teardown: Callable[[Any], None] = _close_task_log,
) -> DataFrame:
    """Tag each reading with the index of the task that processed it.

    Each task calls ``setup`` once before processing its rows and ``teardown`` once afterwards. To
    apply a custom map function, use :func:`~weirline.operators.callbacks.map_in_tasks`.
    """

    def add_task_index(
        batch: pa.RecordBatch, resource: Any, task_index: int
    ) -> pa.RecordBatch:
        indexes = pa.repeat(pa.scalar(task_index, pa.int32()), len(batch))
        return batch.append_column("task_index", indexes)

    readings = load_readings(spark, source).select(SEQ, "id")
    schema = make_schema(seq=BIGINT, id=STRING, task_index=INT)
    return map_in_tasks(readings, add_task_index, schema, setup, teardown)
