"""Order payment timeouts and reconciliation against payment provider receipts.

Both jobs aggregate each side to its earliest event instead of joining the sides, so a hot key
causes neither a skewed task nor a many-to-many join explosion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.operators.columns import union_all
from weirline.schemas import BIGINT, ORDER_LOG, RECEIPT_LOG, STRING, make_schema
from weirline.session import run_concurrently
from weirline.sinks.files import save
from weirline.sinks.tables import RevisionTable
from weirline.sources.tables import Source, load
from weirline.storage import resolve_job_folder
from weirline.streaming.job import DEFAULT_RUN_OPTIONS, RunOptions, StreamJob

# The columns that each side contributes to a transaction, with the ordering columns first.
_PAYMENT_FIELDS = {"paid_ts": BIGINT, "paid_seq": BIGINT, "order_id": BIGINT}
_RECEIPT_FIELDS = {"receipt_ts": BIGINT, "receipt_seq": BIGINT, "pay_channel": STRING}
TRANSACTIONS_SCHEMA = make_schema(
    tx_id=STRING, **_PAYMENT_FIELDS, **_RECEIPT_FIELDS, outcome=STRING
)


def order_payment_timeouts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    timeout_seconds: int = 900,
) -> DataFrame:
    """Classify each order by the time between its first create event and its first payment.

    The ``outcome`` is 'paid', 'paid_late', 'unpaid' or 'not_created'. All orders are written to
    ``outcomes``; unpaid and late-paid orders are also written to ``timeouts``.
    """
    events = load(spark, source, ORDER_LOG).filter(
        "event_type IN ('create', 'pay') AND order_id IS NOT NULL AND ts IS NOT NULL"
    )
    orders = events.groupBy("order_id").agg(
        F.expr("min(ts) FILTER (WHERE event_type = 'create') AS created_ts"),
        F.expr("min(ts) FILTER (WHERE event_type = 'pay') AS paid_ts"),
    )
    outcome = (
        F.when(F.isnull("created_ts"), "not_created")
        .when(F.isnull("paid_ts"), "unpaid")
        .when(F.try_subtract("paid_ts", "created_ts") > timeout_seconds, "paid_late")
        .otherwise("paid")
    )
    folder = resolve_job_folder(spark, output, "order_payment_timeouts")
    outcomes = save(orders.withColumn("outcome", outcome), folder / "outcomes")
    save(outcomes.filter("outcome IN ('unpaid', 'paid_late')"), folder / "timeouts")
    return outcomes


def payment_reconciliation(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    receipts: Source | None = None,
    tolerance_seconds: int = 5,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> DataFrame:
    """Reconcile the payment stream with the provider's receipt stream by transaction ID.

    ``receipts`` defaults to ``source``. The earliest event on each side is used, however late it
    arrives. A transaction is stored in ``matched`` while the two timestamps differ by at most
    ``tolerance_seconds``, and otherwise in ``unmatched``, with the ``outcome`` 'no_receipt',
    'no_payment' or 'out_of_time'.

    Each batch appends only changed transactions; the row with the highest ``batch_no`` is current.
    A row with a null outcome is a tombstone, meaning the transaction is in the other table.
    """
    job = StreamJob(spark, "payment_reconciliation", output, options)
    matched = RevisionTable(job.folder / "matched", TRANSACTIONS_SCHEMA, ["tx_id"])
    unmatched = RevisionTable(job.folder / "unmatched", TRANSACTIONS_SCHEMA, ["tx_id"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_revisions(table: RevisionTable, condition: Column) -> None:
            masked_cols = {
                name: F.when(condition, F.col(name))
                for name in TRANSACTIONS_SCHEMA.names[1:]
            }
            revisions = batch_df if batch_id else batch_df.filter(condition)
            table.write(revisions.withColumns(masked_cols), batch_id)

        is_matched = F.col("outcome") == "matched"
        run_concurrently(
            batch_df.sparkSession,
            lambda: write_revisions(matched, is_matched),
            lambda: write_revisions(unmatched, ~is_matched),
        )

    payment_stream = job.stream(source, ORDER_LOG).filter("event_type = 'pay'")
    receipt_stream = job.stream(source if receipts is None else receipts, RECEIPT_LOG)
    events = union_all(
        _select_transaction_events(payment_stream, *_PAYMENT_FIELDS),
        _select_transaction_events(receipt_stream, *_RECEIPT_FIELDS),
    )
    job.run_updates(_reconcile_transactions(events, tolerance_seconds), write_batch)
    current = union_all(matched.read(), unmatched.read()).filter("outcome IS NOT NULL")
    return current.select(
        "tx_id", "order_id", "paid_ts", "pay_channel", "receipt_ts", "outcome"
    )


def _select_transaction_events(
    events: DataFrame, ts_col: str, seq_col: str, detail_col: str
) -> DataFrame:
    valid_events = events.filter("ts IS NOT NULL AND tx_id != ''")
    return valid_events.selectExpr(
        "tx_id", f"ts AS {ts_col}", f"seq AS {seq_col}", detail_col
    )


def _reconcile_transactions(events: DataFrame, tolerance_seconds: int) -> DataFrame:
    def earliest_event(ts_col: str, *other_cols: str) -> Column:
        return F.min(F.when(F.isnotnull(ts_col), F.struct(ts_col, *other_cols)))

    diff_seconds = F.try_subtract("paid_ts", "receipt_ts")
    outcome = (
        F.when(F.isnull("receipt_ts"), "no_receipt")
        .when(F.isnull("paid_ts"), "no_payment")
        .when(diff_seconds.between(-tolerance_seconds, tolerance_seconds), "matched")
        .otherwise("out_of_time")
    )
    return (
        events.groupBy("tx_id")
        .agg(
            earliest_event(*_PAYMENT_FIELDS).alias("payment"),
            earliest_event(*_RECEIPT_FIELDS).alias("receipt"),
        )
        .select("tx_id", "payment.*", "receipt.*")
        .withColumn("outcome", outcome)
    )
