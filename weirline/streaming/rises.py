"""Alerts for sustained rises on a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame

from weirline.functions.times import NEG_INFINITY_MS
from weirline.operators.rises import ALERT_TIME, RiseDetector
from weirline.session import cached, run_concurrently
from weirline.sinks.base import Sink
from weirline.sinks.tables import SnapshotTable
from weirline.storage import Folder


class RiseAlertStream:
    """Writes each alert in the batch in which the watermark reaches its deadline.

    Consumes rows from :class:`~weirline.streaming.reorder.EventTimeReorderBuffer` and stores one
    state row per key, with the latest value and the rise of the currently open run.
    """

    def __init__(
        self,
        detector: RiseDetector,
        interval_ms: int,
        state_folder: Folder,
        alerts: Sink,
    ):
        self._rises = detector
        self._interval_ms = interval_ms
        self._open_runs = SnapshotTable(state_folder)
        self._alerts = alerts

    def __call__(self, rows: DataFrame, batch_id: int, settled_ms: int) -> None:
        detector, open_runs = self._rises, self._open_runs
        prev_watermark_ms = open_runs.note_before(
            batch_id, "settled_ms", NEG_INFINITY_MS
        )
        with cached(
            detector.runs(rows, open_runs.before(batch_id), self._interval_ms)
        ) as runs:
            alerts = detector.alerts(runs, [self._interval_ms])
            due_alerts = alerts.filter(
                f"{prev_watermark_ms} < {ALERT_TIME} AND {ALERT_TIME} <= {settled_ms}"
            )
            run_concurrently(
                rows.sparkSession,
                lambda: self._alerts.write(due_alerts, batch_id),
                lambda: open_runs.replace(
                    detector.open_runs(runs), batch_id, settled_ms=settled_ms
                ),
            )
