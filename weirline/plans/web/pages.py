"""Top-N most requested pages over a 30-minute window that slides every minute.

A *page request* is a valid log line with the method ``GET`` whose URL is not a static file. A
window is first ranked ``delay_ms`` after its end, in event time, and accepts late updates for
another ``lateness_ms``. Every valid line advances the watermark, even if it is not a page request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.functions.text import ends_with_any
from weirline.functions.times import MINUTE, SECOND
from weirline.operators.lateness import HIGH_WATER_MARK, Lateness, WindowClock
from weirline.operators.ranking import ReportLabels, format_ranking_report
from weirline.operators.windows import (
    WINDOW_END,
    SlidingWindows,
    rank_counts,
    aggregate_by_span,
)
from weirline.schemas import ACCESS_LOG, BIGINT, INT, STRING, make_schema
from weirline.session import cached, run_concurrently
from weirline.sinks.files import save, write_text_blocks
from weirline.sinks.tables import AppendTable, SnapshotTable
from weirline.sources.parsing import (
    IS_VALID,
    REJECTED_LINES_SCHEMA,
    filter_valid,
    parse_access_log,
    rejected,
)
from weirline.sources.tables import InputFormat, Source, load
from weirline.storage import resolve_job_folder
from weirline.streaming.job import DEFAULT_RUN_OPTIONS, RunOptions, StreamJob
from weirline.streaming.windows import WindowQuery, WindowStream

DEFAULT_TOP_N = 3
LAST_HALF_HOUR = SlidingWindows(30 * MINUTE, MINUTE)
# URL suffixes that identify static files rather than pages.
STATIC_EXTENSIONS = (".css", ".js", ".png", ".ico")

RANKINGS_SCHEMA = make_schema(window_end_ms=BIGINT, row_num=INT, url=STRING, cnt=BIGINT)
REQUESTS_SCHEMA = make_schema(
    seq=BIGINT, ip=STRING, user_id=STRING, ts=BIGINT, http_method=STRING, url=STRING
)


def is_page_request() -> Column:
    """Return a case-sensitive predicate that matches ``GET`` requests for non-static URLs."""
    return (F.col("http_method") == "GET") & ~ends_with_any(
        F.col("url"), STATIC_EXTENSIONS
    )


def hot_pages(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    ranks: int = DEFAULT_TOP_N,
    delay_ms: int = SECOND,
    lateness_ms: int = MINUTE,
    input_format: InputFormat = "parquet",
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Stream an access log and rank the most requested pages, breaking ties by ascending URL.

    Each window's final ranking is appended to ``rankings``. Until then, ``provisional`` holds its
    latest ranking, where an updated count replaces the URL's previous count. Requests that arrive
    after all their windows have closed go to ``late``, and malformed lines to ``quarantine``.
    """
    job = StreamJob(spark, "hot_pages", output, options)
    query = WindowQuery(
        keys=["url"],
        time_ms=F.col("ts"),
        windows=LAST_HALF_HOUR,
        lateness=Lateness(delay_ms, lateness_ms),
        counted=is_page_request(),
        ranks=ranks,
    )
    rankings_table = AppendTable(job.folder / "rankings", RANKINGS_SCHEMA)
    quarantine_table = AppendTable(job.folder / "quarantine", REJECTED_LINES_SCHEMA)
    window_stream = WindowStream(
        query,
        job.state,
        rankings_table,
        late=AppendTable(job.folder / "late", REQUESTS_SCHEMA),
        provisional=SnapshotTable(job.folder / "provisional", RANKINGS_SCHEMA),
    )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        parsed = parse_access_log(lines).withColumn(
            "line", F.when(~F.col(IS_VALID), F.col("line"))
        )
        with cached(parsed):
            run_concurrently(
                lines.sparkSession,
                lambda: window_stream(filter_valid(parsed), batch_id),
                lambda: quarantine_table.write(rejected(parsed), batch_id),
            )

    job.run(
        job.log(source, ACCESS_LOG, input_format),
        process_batch,
        at_end=window_stream.close,
    )
    return rankings_table.read()


def hot_pages_late_requests(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    delay_ms: int = SECOND,
    lateness_ms: int = MINUTE,
    input_format: InputFormat = "parquet",
) -> DataFrame:
    """Find page requests that arrived after all their windows closed and write them to ``late``.

    This is the batch equivalent of the ``late`` output of :func:`hot_pages`.
    """
    lateness = Lateness(delay_ms, lateness_ms)
    requests = _page_requests_with_lateness(
        load(spark, source, ACCESS_LOG, input_format), lateness
    )
    late_requests = requests.filter(
        lateness.has_closed(LAST_HALF_HOUR.last_end(F.col("ts")))
    )
    folder = resolve_job_folder(spark, output, "hot_pages_late_requests")
    return save(late_requests.select(*REQUESTS_SCHEMA.names), folder / "late")


def hot_pages_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    ranks: int = DEFAULT_TOP_N,
    delay_ms: int = SECOND,
    lateness_ms: int = MINUTE,
    # The default labels are Chinese for "window end time", "page URL" and "views".
    heading: str = "窗口结束时间:",
    url_label: str = "页面URL",
    count_label: str = "浏览量",
    input_format: InputFormat = "parquet",
) -> DataFrame:
    """Render each window's final page ranking from a stored log as a text report.

    Writes the reports to the ``reports`` table, and as plain text in time order to ``text``.
    """
    lateness = Lateness(delay_ms, lateness_ms)
    requests = _page_requests_with_lateness(
        load(spark, source, ACCESS_LOG, input_format), lateness
    )
    closed_ms = F.col(HIGH_WATER_MARK) - lateness.total_ms
    spans = aggregate_by_span(
        requests, ["url"], F.col("ts"), LAST_HALF_HOUR, closed_ms=closed_ms
    )
    ranking = rank_counts(spans, "url", LAST_HALF_HOUR, ranks)
    labels = ReportLabels(heading, url_label, count_label)
    folder = resolve_job_folder(spark, output, "hot_pages_report")
    reports = save(
        format_ranking_report(ranking, WINDOW_END, "url", labels), folder / "reports"
    )
    write_text_blocks(reports.orderBy(WINDOW_END), "report", folder / "text")
    return reports


def _page_requests_with_lateness(lines: DataFrame, lateness: Lateness) -> DataFrame:
    clock = WindowClock(
        filter_valid(parse_access_log(lines)), F.col("ts"), LAST_HALF_HOUR, [lateness]
    )
    return clock.marked_rows().filter(is_page_request())
