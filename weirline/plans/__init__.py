"""Batch and streaming job entry points.

Each job takes a Spark session and a source, and returns its result as a DataFrame. Jobs that write
data also take an ``output`` folder, which defaults to a new folder under
``spark.checkpoint.dir``. Streaming jobs take ``options`` to configure the run.
"""

from weirline.plans.ingest import (
    ingest_access_log,
    ingest_behavior_csv,
    ingest_sensor_csv,
)
from weirline.plans.marketing.ads import ad_click_cap_alerts, ad_clicks_by_province
from weirline.plans.marketing.channels import (
    channel_counts,
    channel_counts_stream,
    channel_reach_approx,
)
from weirline.plans.marketing.maps import rows_to_maps
from weirline.plans.orders.logins import login_failure_alerts
from weirline.plans.orders.payments import (
    order_payment_timeouts,
    payment_reconciliation,
)
from weirline.plans.sensors.aggregates import (
    accumulators_in_sql,
    avg_udaf,
    table_aggregate_changelog,
)
from weirline.plans.sensors.alerts import (
    deadline_events,
    jump_alerts,
    rising_alerts,
    rising_alerts_stream,
    wall_clock_monitor,
)
from weirline.plans.sensors.delivery import (
    append_search_index,
    publish_text_messages,
    relay_topic_json,
    upsert_hash_store,
    upsert_relational_table,
    upsert_search_index,
)
from weirline.plans.sensors.folders import follow_csv_table, follow_text_folder
from weirline.plans.sensors.functions import hash_code, map_with_context, split_id
from weirline.plans.sensors.late import (
    late_readings,
    tumbling_max_by,
    tumbling_max_by_stream,
    watermark_bounded,
    window_with_lateness,
)
from weirline.plans.sensors.rolling import (
    key_profile,
    rolling_max_by,
    rolling_reduce,
    running_count,
    sliding_count_window,
    tumbling_count_window,
)
from weirline.plans.sensors.routing import (
    merge_streams,
    redistribute_readings,
    route_high_low,
    sensor_line_transforms,
    union_readings,
)
from weirline.plans.sensors.stats import (
    export_stats_single_file,
    group_stats,
    group_stats_changelog,
    moving_stats,
    moving_stats_stream,
    to_changelog,
    top_two_per_key,
)
from weirline.plans.sensors.tables import (
    export_sensor_csv,
    insert_into,
    run_checkpointed,
    sql_on_view,
    stream_sensor_lines,
)
from weirline.plans.sensors.topics import (
    archive_topic_text,
    ingest_sensor_topic,
    partition_running_count,
    sensor_alert_feed,
    validate_json_strict,
)
from weirline.plans.sensors.windows import (
    processing_time_sliding,
    processing_time_totals,
    session_count,
    tumbling_stats,
    window_aggregate,
    window_apply,
    window_medians,
)
from weirline.plans.shop.item_streams import hot_items_rank_changelog, hot_items_stream
from weirline.plans.shop.items import (
    hot_items,
    hot_items_by_category,
    hot_items_report,
    hot_items_sql,
    sliding_count,
)
from weirline.plans.shop.log import (
    export_json,
    user_sessions_stream,
    watermark_ascending,
)
from weirline.plans.shop.traffic import (
    hourly_traffic_summary,
    page_views,
    page_views_late_merge,
    page_views_stream,
)
from weirline.plans.shop.visitor_streams import visitors_per_event_stream
from weirline.plans.shop.visitors import (
    emit_per_event,
    hashed_distinct,
    mark_seen,
    unique_visitors,
    unique_visitors_approx,
    unique_visitors_cumulative,
    unique_visitors_running_hashed,
    unique_visitors_stream,
)
from weirline.plans.text.words import running_word_count, word_count
from weirline.plans.web.pages import (
    hot_pages,
    hot_pages_late_requests,
    hot_pages_report,
)

__all__ = [
    "accumulators_in_sql",
    "ad_click_cap_alerts",
    "ad_clicks_by_province",
    "append_search_index",
    "archive_topic_text",
    "avg_udaf",
    "channel_counts",
    "channel_counts_stream",
    "channel_reach_approx",
    "deadline_events",
    "emit_per_event",
    "export_json",
    "export_sensor_csv",
    "export_stats_single_file",
    "follow_csv_table",
    "follow_text_folder",
    "group_stats",
    "group_stats_changelog",
    "hash_code",
    "hashed_distinct",
    "hot_items",
    "hot_items_by_category",
    "hot_items_rank_changelog",
    "hot_items_report",
    "hot_items_sql",
    "hot_items_stream",
    "hot_pages",
    "hot_pages_late_requests",
    "hot_pages_report",
    "hourly_traffic_summary",
    "ingest_access_log",
    "ingest_behavior_csv",
    "ingest_sensor_csv",
    "ingest_sensor_topic",
    "insert_into",
    "jump_alerts",
    "key_profile",
    "late_readings",
    "login_failure_alerts",
    "map_with_context",
    "mark_seen",
    "merge_streams",
    "moving_stats",
    "moving_stats_stream",
    "order_payment_timeouts",
    "page_views",
    "page_views_late_merge",
    "page_views_stream",
    "partition_running_count",
    "payment_reconciliation",
    "processing_time_sliding",
    "processing_time_totals",
    "publish_text_messages",
    "redistribute_readings",
    "relay_topic_json",
    "rising_alerts",
    "rising_alerts_stream",
    "rolling_max_by",
    "rolling_reduce",
    "route_high_low",
    "rows_to_maps",
    "run_checkpointed",
    "running_count",
    "running_word_count",
    "sensor_alert_feed",
    "sensor_line_transforms",
    "session_count",
    "sliding_count",
    "sliding_count_window",
    "split_id",
    "sql_on_view",
    "stream_sensor_lines",
    "table_aggregate_changelog",
    "to_changelog",
    "top_two_per_key",
    "tumbling_count_window",
    "tumbling_max_by",
    "tumbling_max_by_stream",
    "tumbling_stats",
    "union_readings",
    "unique_visitors",
    "unique_visitors_approx",
    "unique_visitors_cumulative",
    "unique_visitors_running_hashed",
    "unique_visitors_stream",
    "upsert_hash_store",
    "upsert_relational_table",
    "upsert_search_index",
    "user_sessions_stream",
    "validate_json_strict",
    "visitors_per_event_stream",
    "wall_clock_monitor",
    "watermark_ascending",
    "watermark_bounded",
    "window_aggregate",
    "window_apply",
    "window_medians",
    "window_with_lateness",
    "word_count",
]
