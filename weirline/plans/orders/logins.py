"""Brute-force login detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.operators.sequences import lag_scan
from weirline.schemas import LOGIN_LOG, SEQ
from weirline.sources.tables import Source, load


def login_failure_alerts(
    spark: SparkSession, source: Source, *, within_seconds: int = 2
) -> DataFrame:
    """Return each failed login that directly follows another failure within ``within_seconds``.

    Each user's attempts are sorted by event time first, so late arrivals do not affect the
    result. Any attempt whose status is not exactly 'fail' ends a run of consecutive failures.
    """
    attempts = load(spark, source, LOGIN_LOG).filter(
        "user_id IS NOT NULL AND ts IS NOT NULL"
    )
    return (
        attempts.selectExpr(SEQ, "user_id", "ts", "ip", "status = 'fail' AS failed")
        .transform(lag_scan(["user_id"], ["ts", SEQ], SEQ, "ts", "failed"))
        .filter("failed AND previous_failed")
        .filter(F.try_subtract("ts", "previous_ts") <= within_seconds)
        .drop("failed", "previous_failed")
    )
