"""Aggregates that a caller defines by an accumulator and its add, merge and finish steps.

An accumulator is a few doubles. The steps work on NumPy arrays, many accumulators at a time, so
there is no Python call per row or per group. Every task reduces its own rows before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructType

from weirline.operators.callbacks import group_starts
from weirline.operators.columns import union_all
from weirline.operators.slices import SLICE, SliceBoundaries
from weirline.schemas import DOUBLE, make_schema

# The column that holds an accumulator in a table.
STATE = "state"
BEFORE, AFTER = "before", "after"

_STATE_TYPE = ArrayType(DOUBLE)
_VALUE = "_value"

# Some accumulators, as one row of an array per field, so that ``total, count = states`` works.
States = np.ndarray


@dataclass(frozen=True)
class Accumulator:
    """How values are gathered. Null values are skipped.

    Attributes:
        empty: The fields before any value.
        add: ``add(states, values)`` gives the fields after one more value.
        merge: ``merge(earlier, later)`` gives the fields for the values of both. It must be
            associative, and ``empty`` must change nothing.
    """

    empty: Sequence[float]
    add: Callable[[States, np.ndarray], Sequence[np.ndarray]]
    merge: Callable[[States, States], Sequence[np.ndarray]]

    @property
    def result_type(self) -> DataType:
        """The type of :meth:`results`."""
        return _STATE_TYPE

    def results(self, states: States) -> pa.Array:
        """What each accumulator stands for; here the list of its fields."""
        bounds = np.arange(0, states.size + 1, len(self.empty), dtype=np.int32)
        return pa.ListArray.from_arrays(bounds, states.T.ravel())

    def of_each(self, values: pa.Array) -> States:
        """For each value, the accumulator that has seen only that value."""
        states = np.tile(np.array(self.empty, float)[:, None], len(values))
        known = np.asarray(values.is_valid())
        states[:, known] = self.add(
            states[:, known], np.asarray(values.drop_null(), float)
        )
        return states

    def running(self, states: States, starts: Sequence[int]) -> States:
        """Merge into each accumulator all those before it in its group, doubling the reach."""
        count = states.shape[1]
        states = states.copy()
        reach = 1
        place = np.arange(count) - np.repeat(starts, np.diff(starts, append=count))
        while len(later := np.flatnonzero(place >= reach)):
            states[:, later] = self.merge(states[:, later - reach], states[:, later])
            reach *= 2
        return states


@dataclass(frozen=True)
class Aggregate(Accumulator):
    """An accumulator that stands for one number: ``finish(states)``, where NaN means null."""

    finish: Callable[[States], np.ndarray]

    @property
    def result_type(self) -> DataType:
        return DOUBLE

    def results(self, states: States) -> pa.Array:
        with np.errstate(invalid="ignore", divide="ignore"):
            return pa.array(self.finish(states), pa.float64(), from_pandas=True)


@dataclass(frozen=True)
class TableAggregate(Accumulator):
    """An accumulator that stands for several rows: ``emit(states)``, where NaN means null."""

    columns: StructType
    emit: Callable[[States], Sequence[Sequence]]

    @property
    def result_type(self) -> DataType:
        return ArrayType(self.columns)

    def results(self, states: States) -> pa.Array:
        rows, count = self.emit(states), states.shape[1]
        columns = [
            np.column_stack([np.broadcast_to(cell, count) for cell in cells]).ravel()
            for cells in zip(*rows, strict=True)
        ]
        bounds = len(rows) * np.arange(count + 1, dtype=np.int32)
        arrays = [pa.array(column, from_pandas=True) for column in columns]
        records = pa.StructArray.from_arrays(arrays, self.columns.names)
        return pa.ListArray.from_arrays(bounds, records).cast(
            to_arrow_type(self.result_type)
        )


def accumulate(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    aggregates: Mapping[str, Accumulator],
) -> DataFrame:
    """One row per key with each aggregate's result for the column ``value``. Null is a key too."""
    partial = _partial_aggregate(rows, keys, value, aggregates)
    return _merge_partial_states(partial, keys, aggregates)


def aggregate_states(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    accumulator: Accumulator,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """One row per key with its ``STATE``, carrying on from an ``earlier`` such table."""
    bare = {STATE: _to_accumulator(accumulator)}
    return _merge_partial_states(
        union_all(earlier, _partial_aggregate(rows, keys, value, bare)), keys, bare
    )


def with_running_results(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    aggregate: Accumulator,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """For each row its keys, its ``order``, and its key's result ``BEFORE`` and ``AFTER`` it.

    ``BEFORE`` is null for a key's first row, unless ``earlier`` has :func:`accumulators` for it. A
    hot key is worked on in slices, each of which starts from the accumulator of those before it.
    """
    slices = SliceBoundaries.of(rows, keys, [order])
    within = [*keys, SLICE]
    rows = slices.assign(rows.select(*keys, order, F.col(value).alias(_VALUE)))
    totals = union_all(aggregate_states(rows, within, _VALUE, aggregate), earlier)
    seeds = _running_aggregate(totals, keys, SLICE, _to_accumulator(aggregate)).where(
        F.col(BEFORE).isNotNull()
    )
    seeded = union_all(rows, seeds.select(*within, F.col(BEFORE).alias(STATE)))
    return (
        _running_aggregate(seeded, within, order, aggregate)
        .where(F.col(order).isNotNull())
        .drop(SLICE)
    )


def _to_accumulator(aggregate: Accumulator) -> Accumulator:
    return Accumulator(aggregate.empty, aggregate.add, aggregate.merge)


def _states_from_arrow(accumulator: Accumulator, lists: pa.Array) -> States:
    return lists.flatten().to_numpy().reshape(-1, len(accumulator.empty)).T


def _repartition_and_sort(
    rows: DataFrame, keys: Sequence[str], *order: str
) -> DataFrame:
    return rows.repartition(*keys).sortWithinPartitions(*keys, *order)


def _build_output_schema(
    rows: DataFrame, kept: Sequence[str], added: Mapping[str, DataType]
) -> StructType:
    return make_schema(**{name: rows.schema[name].dataType for name in kept}, **added)


def _merge_batch_states(
    batch: pa.RecordBatch, keys: Sequence[str], aggregates: Mapping[str, Accumulator]
) -> pa.RecordBatch:
    """Merge the accumulators of each key in a batch that is sorted by the keys."""
    starts = group_starts(batch, keys)
    lasts = np.append(starts[1:], len(batch)) - 1
    totals = batch.select(keys).take(starts)
    for name, aggregate in aggregates.items():
        states = aggregate.running(_states_from_arrow(aggregate, batch[name]), starts)[
            :, lasts
        ]
        totals = totals.append_column(name, _to_accumulator(aggregate).results(states))
    return totals


def _partial_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    aggregates: Mapping[str, Accumulator],
) -> DataFrame:
    """One row of accumulators for each key of each Arrow batch, without a shuffle."""

    def run_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by([(key, "ascending") for key in keys])
            for name, aggregate in aggregates.items():
                states = aggregate.of_each(batch[_VALUE])
                batch = batch.append_column(
                    name, _to_accumulator(aggregate).results(states)
                )
            yield _merge_batch_states(batch, keys, aggregates)

    schema = _build_output_schema(rows, keys, dict.fromkeys(aggregates, _STATE_TYPE))
    return rows.select(*keys, F.col(value).alias(_VALUE)).mapInArrow(run_task, schema)


def _merge_partial_states(
    partial: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Accumulator]
) -> DataFrame:
    def finished(totals: pa.RecordBatch) -> pa.RecordBatch:
        results = [
            one.results(_states_from_arrow(one, totals[name]))
            for name, one in aggregates.items()
        ]
        return pa.record_batch(
            [*totals.select(keys).columns, *results], [*keys, *aggregates]
        )

    def run_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A batch's last key may go on in the next one.
        held = []
        for batch in batches:
            joined = pa.concat_batches(
                [*held, _merge_batch_states(batch, keys, aggregates)]
            )
            totals = _merge_batch_states(joined, keys, aggregates)
            held = [totals[-1:]]
            yield finished(totals[:-1])
        yield from map(finished, held)

    types = {name: aggregate.result_type for name, aggregate in aggregates.items()}
    return _repartition_and_sort(partial, keys).mapInArrow(
        run_task, _build_output_schema(partial, keys, types)
    )


def _running_aggregate(
    rows: DataFrame, keys: Sequence[str], order: str, aggregate: Accumulator
) -> DataFrame:
    """Running results over rows that each bring either a ``STATE`` or a value."""

    def run_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key = None
        last = aggregate.of_each(pa.nulls(1))
        for batch in batches:
            has_values = _VALUE in batch.schema.names
            states = aggregate.of_each(
                batch[_VALUE] if has_values else pa.nulls(len(batch))
            )
            states[:, np.asarray(batch[STATE].is_valid())] = _states_from_arrow(
                aggregate, batch[STATE]
            )
            labels = batch.select(keys)
            goes_on = labels[:1].to_pylist() == last_key
            starts = group_starts(batch, keys)[int(goes_on) :]
            # The accumulator that the previous batch ended on stands in front.
            states = aggregate.running(np.hstack([last, states]), [0, *(starts + 1)])
            results = aggregate.results(states)
            rows = np.arange(len(batch))
            before = results.take(pa.array(rows, mask=np.isin(rows, starts)))
            columns = [*labels.columns, batch[order], before, results[1:]]
            yield pa.record_batch(columns, [*keys, order, BEFORE, AFTER])
            last_key = labels[-1:].to_pylist()
            last = states[:, -1:]

    types = dict.fromkeys((BEFORE, AFTER), aggregate.result_type)
    schema = _build_output_schema(rows, [*keys, order], types)
    return _repartition_and_sort(rows, keys, order).mapInArrow(run_task, schema)
