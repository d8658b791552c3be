"""Skew-resistant ordered window operations per key.

``Window.partitionBy(key).orderBy(...)`` sorts each key in a single task. :class:`SliceBoundaries`
range-partitions hot keys into consecutive slices. Each slice is sorted independently and then
combined with the totals or the last few rows of the preceding slices. Other keys are not split,
and results are exact regardless of where the boundaries fall.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegralType

from weirline.operators.measures import Measures, merge_aggregates
from weirline.operators.ranges import MAX_CUTS, with_composite_range_index
from weirline.operators.ranking import last_n_per_group

SLICE = "_slice"
IS_CONTEXT = "_is_context"

MIN_SLICE_ROWS_SETTING = "spark.weirline.minSliceRows"
_MIN_SLICE_ROWS = 1_000
# Use several slices per shuffle partition so that hash partitioning distributes them evenly.
_SLICES_PER_PARTITION = 8
# A key is hot if it would fill a partition by itself, or holds this fraction of the table.
_HOT_KEY_FRACTION = 1 / 8
_SAMPLES_PER_SLICE = 64
_SAMPLE_SEED = 1
# Slice index for keys that are not split.
_UNSLICED = -1
_KEY_HASH = "_key_hash"
_NO_KEY_HASH = 0


@dataclass(frozen=True)
class SliceBoundaries:
    """Range boundaries that split a table's hot keys into slices.

    Attributes:
        keys: The grouping columns; empty for a global ordering.
        order: Numeric columns that order the rows of a key without ties.
        cuts: Ascending ``(key hash, *order)`` boundaries, at most about ``MAX_CUTS``.
        peak: The maximum of the column passed to :meth:`of` as ``peak_of``, if any.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[tuple] = ()
    peak: int | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        peak_of: Column | None = None,
    ) -> SliceBoundaries:
        """Detect hot keys and compute their boundaries. Eagerly scans the key and order columns.

        The boundaries come from a sample whose size is independent of the table size. Sampling
        affects only partitioning, never results. The exact maximum (:attr:`peak`) of the integer
        column ``peak_of`` is also computed, which saves the caller an extra table scan.
        """
        for name in order_cols:
            if not isinstance(df.schema[name].dataType, IntegralType | DoubleType):
                raise TypeError(
                    f"the order column {name} must be an integer or a double"
                )
        peak_of = F.lit(None).cast("bigint") if peak_of is None else peak_of
        if not keys and len(order_cols) == 1:
            return cls(
                keys,
                order_cols,
                *_sample_boundaries_and_max(df, order_cols[0], peak_of),
            )
        total_rows, max_value = df.agg(F.count("*"), F.max(peak_of)).first()
        num_slices = _slice_count(df.sparkSession, total_rows)
        if num_slices < 2:
            return cls(keys, order_cols, peak=max_value)
        samples_per_slice = min(_SAMPLES_PER_SLICE, total_rows // num_slices)
        sample = df.sample(num_slices * samples_per_slice / total_rows, _SAMPLE_SEED)
        row_number = F.row_number().over(
            Window.partitionBy(_KEY_HASH).orderBy(*order_cols)
        )
        slice_ends = (
            sample.select(_key_hash(keys), *order_cols)
            .dropna()
            .withColumn("_number", row_number)
            .filter(f"_number % {samples_per_slice} = 0")
        )
        bounds = sorted(tuple(row)[:-1] for row in slice_ends.collect())
        bounds_per_key = Counter(b[0] for b in bounds)
        hot_threshold = min(_SLICES_PER_PARTITION, num_slices * _HOT_KEY_FRACTION)
        return cls(
            keys,
            order_cols,
            [b for b in bounds if bounds_per_key[b[0]] >= hot_threshold],
            max_value,
        )

    @cached_property
    def window(self) -> WindowSpec:
        """The ordered window spec, partitioned by key and slice."""
        return Window.partitionBy(*self.keys, SLICE).orderBy(*self.order)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``SLICE`` column that the other methods require."""
        if not self.cuts:
            return df.withColumn(SLICE, F.lit(_UNSLICED))
        df = df.select("*", _key_hash(self.keys))
        df = with_composite_range_index(df, SLICE, [_KEY_HASH, *self.order], self.cuts)
        hot_keys = ", ".join(
            f"{key_hash}L" for key_hash in sorted({b[0] for b in self.cuts})
        )
        slice_index = F.expr(f"if({_KEY_HASH} IN ({hot_keys}), {SLICE}, {_UNSLICED})")
        return df.withColumn(SLICE, slice_index).drop(_KEY_HASH)

    def with_context(self, df: DataFrame, preceding: int) -> DataFrame:
        """Copy the ``preceding`` rows before each slice into it, flagged with ``IS_CONTEXT``.

        A frame over :attr:`window` that looks back at most ``preceding`` rows then contains the
        same rows as it would over the whole key. Callers must drop the copies afterwards.
        """
        originals = df.withColumn(IS_CONTEXT, F.lit(False))
        if not (self.cuts and preceding):
            return originals
        tails = last_n_per_group(
            self._hot(df), [*self.keys, SLICE], self.order, preceding
        )
        lookahead = (
            Window.partitionBy(*self.keys)
            .orderBy(*self.order)
            .rowsBetween(1, preceding)
        )
        target_slices = F.array_remove(
            F.collect_set(SLICE).over(lookahead), F.col(SLICE)
        )
        copies = tails.withColumn(SLICE, target_slices).withColumn(
            SLICE, F.explode(SLICE)
        )
        return originals.unionByName(copies.withColumn(IS_CONTEXT, F.lit(True)))

    def running(
        self, df: DataFrame, measures: Measures, inclusive: bool = True
    ) -> DataFrame:
        """Replace each measure column's per-row values with its running total per key.

        The total includes the current row unless ``inclusive`` is false. Context rows do not
        contribute and hold the total at the start of their slice.
        """
        originals = df
        if self.cuts and IS_CONTEXT in df.columns:
            is_original = ~F.col(IS_CONTEXT)
            originals = df.filter(is_original)
            df = df.withColumns(
                {name: F.when(is_original, F.col(name)) for name in measures}
            )
        frame = self.window.rowsBetween(
            Window.unboundedPreceding, 0 if inclusive else -1
        )
        window_exprs = {
            name: m.merge(F.col(name)).over(frame) for name, m in measures.items()
        }
        if not self.cuts:
            return df.withColumns(window_exprs)

        totals = {}
        for name, measure in measures.items():
            totals[name] = measure.add(F.col(f"_before.{name}"), F.col(name))
            if inclusive and isinstance(df.schema[name].dataType, DoubleType):
                # Floating-point sums are order-dependent. A slice must end on exactly the value
                # that the next slice starts from.
                window_exprs["_ends_slice"] = F.lead(SLICE).over(self.window).isNull()
                slice_end_total = F.when(
                    F.col("_ends_slice"), F.col(f"_through.{name}")
                )
                totals[name] = F.coalesce(slice_end_total, totals[name])
        # Safe to broadcast: one row per hot-key slice, so at most twice the number of boundaries.
        slice_totals = F.broadcast(self._slice_totals(originals, measures))
        return (
            df.withColumns(window_exprs)
            .join(
                slice_totals, F.struct(*self.keys, SLICE) == F.col("_slice_key"), "left"
            )
            .withColumns(totals)
            .drop("_slice_key", "_before", "_through", "_ends_slice")
        )

    def _slice_totals(self, df: DataFrame, measures: Measures) -> DataFrame:
        """Return each hot key's cumulative totals per slice, excluding and including that slice."""
        by_slice = Window.partitionBy(*self.keys).orderBy(SLICE)

        def cumulative_totals(offset: int) -> Column:
            frame = by_slice.rowsBetween(Window.unboundedPreceding, offset)
            return F.struct(
                *(
                    m.merge(F.col(name)).over(frame).alias(name)
                    for name, m in measures.items()
                )
            )

        return (
            self._hot(df)
            .groupBy(*self.keys, SLICE)
            .agg(*merge_aggregates(measures))
            .select(
                F.struct(*self.keys, SLICE).alias("_slice_key"),
                cumulative_totals(-1).alias("_before"),
                cumulative_totals(0).alias("_through"),
            )
        )

    @staticmethod
    def _hot(df: DataFrame) -> DataFrame:
        return df.filter(f"{SLICE} != {_UNSLICED}")


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the keys to a value that is exact as a double. Colliding keys only share boundaries."""
    return (F.shiftright(F.xxhash64(*keys), 12) if keys else F.lit(_NO_KEY_HASH)).alias(
        _KEY_HASH
    )


def _sample_boundaries_and_max(
    df: DataFrame, order_col: str, peak_of: Column
) -> tuple[list[tuple], int | None]:
    """Compute boundaries for a global ordering, and the maximum of ``peak_of``, in a single scan.

    No prior row count is needed. Each task hashes its rows into a fixed number of buckets and
    samples one pseudo-random row per bucket, weighted by the bucket's row count.
    """
    max_slices = _max_slices(df.sparkSession)
    num_buckets = math.ceil(
        max_slices * _SAMPLES_PER_SLICE / max(df.rdd.getNumPartitions(), 1)
    )
    order_hash = F.xxhash64(order_col)
    sample = df.groupBy(
        F.spark_partition_id(), F.pmod(order_hash, F.lit(num_buckets))
    ).agg(
        F.min_by(order_col, order_hash).alias("position"),
        F.count("*").alias("weight"),
        F.max(peak_of).alias("peak"),
    )
    by_position = Window.orderBy("position")
    full_frame = by_position.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_fraction = F.sum("weight").over(by_position) / F.sum("weight").over(
        full_frame
    )
    quantiles = (
        sample.withColumn("number", F.ceil(cumulative_fraction * max_slices))
        .groupBy("number")
        .agg(
            F.max("position").alias("end"),
            F.sum("weight").alias("size"),
            F.max("peak").alias("peak"),
        )
        .collect()
    )
    max_value = max(
        (row.peak for row in quantiles if row.peak is not None), default=None
    )
    ends = sorted(
        row.end for row in quantiles if row.end is not None and not math.isnan(row.end)
    )
    num_slices = min(
        _slice_count(df.sparkSession, sum(row.size for row in quantiles)), len(ends)
    )
    bounds = (ends[len(ends) * i // num_slices - 1] for i in range(1, num_slices))
    return [(_NO_KEY_HASH, b) for b in bounds], max_value


def _slice_count(spark: SparkSession, total_rows: int) -> int:
    """Return the number of slices the table would have if all rows shared one key."""
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_MIN_SLICE_ROWS)))
    return min(total_rows // min_rows, _max_slices(spark))


def _max_slices(spark: SparkSession) -> int:
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(num_partitions * _SLICES_PER_PARTITION, MAX_CUTS)
