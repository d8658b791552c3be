"""Ad click jobs. ``ts`` is in epoch seconds, and clicks are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.functions.times import DAY, SECOND, epoch_ms
from weirline.operators.sequences import row_number_scan
from weirline.operators.windows import (
    COUNT,
    LAST_HOUR,
    WINDOW_END,
    count_by_window,
    with_window_end,
)
from weirline.schemas import AD_CLICK_LOG, BIGINT, SEQ, make_schema
from weirline.session import cached, run_concurrently
from weirline.sinks.tables import AppendTable, PartitionedTable
from weirline.sources.tables import Source, load
from weirline.streaming.job import DEFAULT_RUN_OPTIONS, RunOptions, StreamJob
from weirline.streaming.scans import LAST_POSITION, StatefulScan

_CLICK_KEY_FIELDS = {"user_id": BIGINT, "ad_id": BIGINT, "day_end_ms": BIGINT}
CAP_ALERTS_SCHEMA = make_schema(**_CLICK_KEY_FIELDS, alert_seq=BIGINT)
_CLICK_COUNTS_SCHEMA = make_schema(
    **_CLICK_KEY_FIELDS, cnt=BIGINT, **{LAST_POSITION: BIGINT}
)


def ad_clicks_by_province(spark: SparkSession, source: Source) -> DataFrame:
    """Count clicks per province, including null, in one-hour windows sliding every five minutes."""
    clicks = load(spark, source, AD_CLICK_LOG)
    return count_by_window(clicks, ["province"], epoch_ms("ts", SECOND), LAST_HOUR)


def ad_click_cap_alerts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    cap: int = 100,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Flag likely bots: users who click the same ad more than ``cap`` times in a UTC day.

    Clicks within the cap are appended to ``clean``. The first click over the cap adds one row to
    ``alerts``. Returns the alerts, each with the number of clicks filtered out so far.
    """
    job = StreamJob(spark, "ad_click_cap_alerts", output, options)
    clean = AppendTable(job.folder / "clean", AD_CLICK_LOG.schema)
    alerts = AppendTable(job.folder / "alerts", CAP_ALERTS_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.filter(f"{COUNT} <= {cap + 1}")) as capped:
            first_over_cap = capped.filter(f"{COUNT} > {cap}").withColumnRenamed(
                SEQ, "alert_seq"
            )
            run_concurrently(
                batch_df.sparkSession,
                lambda: clean.write(capped.filter(f"{COUNT} <= {cap}"), batch_id),
                lambda: alerts.write(first_over_cap, batch_id),
            )

    clicks = job.log(source, AD_CLICK_LOG).filter(
        "user_id IS NOT NULL AND ad_id IS NOT NULL"
    )
    clicks = with_window_end(clicks, epoch_ms("ts", SECOND), DAY)
    counts = PartitionedTable(job.state, _CLICK_COUNTS_SCHEMA, F.col("day_end_ms"))
    counter = StatefulScan(
        row_number_scan([*_CLICK_KEY_FIELDS], [SEQ]), counts, write_batch
    )
    job.run(clicks.withColumnRenamed(WINDOW_END, "day_end_ms"), counter)
    excess = counts.read().selectExpr(
        *_CLICK_KEY_FIELDS, f"{COUNT} - {cap} AS excess_cnt"
    )
    return alerts.read().join(excess.filter("excess_cnt > 0"), [*_CLICK_KEY_FIELDS])
