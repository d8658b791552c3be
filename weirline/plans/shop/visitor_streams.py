"""Running page view and unique visitor counts, emitted for every page view in a stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirline.functions.hashing import SLOT_BITS, SLOT_SEED, integer_slot
from weirline.functions.times import NEG_INFINITY_MS, HOUR
from weirline.operators.columns import empty, union_all, with_computed
from weirline.operators.lateness import Lateness, WindowClock
from weirline.operators.measures import contributions, row_count, sum_of
from weirline.operators.scan import OrderedScan
from weirline.operators.slices import SliceBoundaries
from weirline.operators.windows import WINDOW_END, SlidingWindows
from weirline.plans.shop.events import hourly_views, time_ms
from weirline.schemas import BIGINT, SEQ, USER_BEHAVIOR, make_schema
from weirline.session import cached, run_concurrently
from weirline.sinks.tables import AppendTable, SnapshotTable
from weirline.sources.tables import Source
from weirline.streaming.job import DEFAULT_RUN_OPTIONS, RunOptions, StreamJob
from weirline.streaming.scans import advance_position

VIEW_COUNTS_SCHEMA = make_schema(
    seq=BIGINT, window_end_ms=BIGINT, pv_cnt=BIGINT, uv_cnt=BIGINT, slot_cnt=BIGINT
)

_USER_STATE_SCHEMA = make_schema(window_end_ms=BIGINT, user_id=BIGINT, views=BIGINT)
# Each slot has one bit in a 64-bit word.
_SLOT_BITMAP_SCHEMA = make_schema(word=BIGINT, occupied=BIGINT)


def visitors_per_event_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    seed: int = SLOT_SEED,
    bits: int = SLOT_BITS,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """For each page view, append its hour's running view and visitor counts to ``counts``.

    Each row also has the cumulative visitor count, approximated by a bitmap of occupied hash slots.
    Once the watermark passes an hour's end, its user state is evicted and late views are dropped.
    """
    job = StreamJob(spark, "visitors_per_event_stream", output, options)
    counts_table = AppendTable(job.folder / "counts", VIEW_COUNTS_SCHEMA)
    users_table = SnapshotTable(job.state / "users", _USER_STATE_SCHEMA)
    slots_table = SnapshotTable(job.state / "slots", _SLOT_BITMAP_SCHEMA)
    zero_lateness = Lateness()

    def process_batch(events: DataFrame, batch_id: int) -> None:
        prev_high_water_ms = users_table.note_before(
            batch_id, "high_water_ms", NEG_INFINITY_MS
        )
        clock = WindowClock(
            events,
            time_ms(),
            SlidingWindows.tumbling(HOUR),
            [zero_lateness],
            prev_high_water_ms,
        )
        prev_seq = users_table.note_before(batch_id, "last_seq", None)
        last_seq = advance_position(events, prev_seq, clock.bounds())
        views = hourly_views(clock.marked_rows()).filter(
            ~zero_lateness.has_closed(F.col(WINDOW_END))
        )
        slot = integer_slot("user_id", seed, bits).cast(BIGINT)
        user_state = union_all(
            empty(spark, _USER_STATE_SCHEMA), users_table.before(batch_id)
        )
        bitmap = union_all(
            empty(spark, _SLOT_BITMAP_SCHEMA), slots_table.before(batch_id)
        )
        high_water_ms = clock.final_ms()
        progress = {"last_seq": last_seq, "high_water_ms": high_water_ms}
        with (
            cached(views.select(SEQ, WINDOW_END, "user_id")) as views,
            cached(_find_first_views(views, slot, user_state, bitmap)) as first_views,
        ):
            active_state = _update_user_state(views, user_state).filter(
                F.col(WINDOW_END) > high_water_ms
            )
            run_concurrently(
                events.sparkSession,
                lambda: counts_table.write(
                    _with_running_counts(views, first_views, user_state, bitmap),
                    batch_id,
                ),
                lambda: users_table.replace(active_state, batch_id, **progress),
                lambda: slots_table.replace(
                    _update_slot_bitmap(first_views, bitmap), batch_id
                ),
            )

    job.run(
        job.log(source, USER_BEHAVIOR).select(SEQ, "user_id", "behavior", "ts"),
        process_batch,
    )
    return counts_table.read()


def _find_first_views(
    views: DataFrame, slot: Column, user_state: DataFrame, bitmap: DataFrame
) -> DataFrame:
    """Return the first view of each user not yet seen in that hour, flagged if its slot is new.

    Each hour's first view with a null user id is included, so that every hour has a row here or in
    ``user_state``. ``is_new_slot`` is null only for that view.
    """
    join_keys = [WINDOW_END, "user_id"]
    first_views = (
        views.groupBy(*join_keys)
        .agg(F.min(SEQ).alias(SEQ))
        .join(user_state, join_keys, "anti")
    )
    # Each partition has one row per hour and user in the word's 64 slots, regardless of view count.
    preceding_rows = (
        Window.partitionBy("word")
        .orderBy(SEQ)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_bit_unset = "(coalesce(occupied, 0) | coalesce(taken, 0)) & bit = 0"
    return (
        _with_bitmap_position(with_computed(first_views, {"slot": slot}))
        .withColumn("taken", F.bit_or("bit").over(preceding_rows))
        .join(bitmap, "word", "left")
        .selectExpr(SEQ, WINDOW_END, "word", "bit", f"{is_bit_unset} AS is_new_slot")
    )


def _with_running_counts(
    views: DataFrame, first_views: DataFrame, user_state: DataFrame, bitmap: DataFrame
) -> DataFrame:
    """Add running counts to the views, continuing from the stored user state and slot bitmap.

    An hour closes as soon as a later one begins, so on-time views from two hours never interleave.
    The slots can therefore be counted per hour too, in the same scan as the views and users.
    """
    measures = {
        "pv_cnt": row_count(),
        "uv_cnt": row_count(F.col("is_new_slot").isNotNull()),
        "slot_cnt": row_count(F.col("is_new_slot")),
    }
    flagged = views.join(first_views.select(SEQ, "is_new_slot"), SEQ, "left")
    increments = flagged.select(SEQ, WINDOW_END, *contributions(measures))
    # Initial count rows have a null seq, so they sort first and need no marker column.
    scan_input = union_all(
        increments, _initial_hourly_counts(first_views, user_state, bitmap)
    )
    scan = OrderedScan(
        [WINDOW_END], [SEQ], {name: sum_of(F.col(name)) for name in measures}
    )
    return scan(
        scan_input, slices=SliceBoundaries.of(views, scan.keys, scan.order)
    ).filter(f"{SEQ} IS NOT NULL")


def _initial_hourly_counts(
    first_views: DataFrame, user_state: DataFrame, bitmap: DataFrame
) -> DataFrame:
    """Return each hour's counts before its first view in the batch."""
    combined = union_all(
        first_views.select(WINDOW_END, "is_new_slot"),
        user_state,
        # Bitmap rows have a null window end, so they sort before all hours.
        bitmap.select("occupied"),
    )
    hourly_counts = combined.groupBy(WINDOW_END).agg(
        F.sum("views").alias("pv_cnt"),
        F.count("user_id").alias("uv_cnt"),
        F.expr("coalesce(sum(bit_count(occupied)), count_if(is_new_slot)) AS slot_cnt"),
    )
    # An unpartitioned window is safe here: there is one row per hour, regardless of traffic.
    preceding_hours = Window.orderBy(WINDOW_END).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return hourly_counts.withColumn(
        "slot_cnt", F.sum("slot_cnt").over(preceding_hours)
    ).dropna(subset=WINDOW_END)


def _with_bitmap_position(df: DataFrame) -> DataFrame:
    bit_mask = F.expr("shiftleft(1L, int(slot & 63))")
    return df.withColumns({"word": F.shiftright("slot", 6), "bit": bit_mask})


def _update_user_state(views: DataFrame, user_state: DataFrame) -> DataFrame:
    increments = views.selectExpr(WINDOW_END, "user_id", "1L AS views")
    return (
        union_all(increments, user_state)
        .groupBy(WINDOW_END, "user_id")
        .agg(F.sum("views").alias("views"))
    )


def _update_slot_bitmap(first_views: DataFrame, bitmap: DataFrame) -> DataFrame:
    new_bits = first_views.filter("is_new_slot").selectExpr("word", "bit AS occupied")
    return (
        union_all(new_bits, bitmap)
        .groupBy("word")
        .agg(F.bit_or("occupied").alias("occupied"))
    )
