"""Allocate exact quotas to shards using a tree of multivariate hypergeometric draws.

The result has the same distribution as shuffling all blocks and splitting them into equal shards,
but is computed from counts alone. Randomness is hash-based, so reruns and task retries are
deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.llm.frames import bind_once, prevent_inlining, named_struct

# Number of tree levels between repartitions of the nodes.
_LEVELS_PER_STAGE = 4


def hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of ``successes`` items appear in ``draws`` draws from ``population``.

    Draws are without replacement. Uses the Gumbel-max trick: iterates over the possible counts,
    updating the log-probability by the ratio of consecutive probabilities, and picks the count
    that scores highest after adding Gumbel noise. By Hoeffding's bound, the truncated tails have a
    total probability below 1e-17.
    """
    mean = successes.cast("double") * draws / F.greatest(population, F.lit(1))
    max_deviation = F.sqrt(F.least(successes, draws) * 20.0)
    failures = population - successes
    min_count = F.greatest(F.lit(0), draws - failures, F.floor(mean - max_deviation))
    max_count = F.least(successes, draws, F.ceil(mean + max_deviation))

    def update_argmax(acc: Column, count: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, count), 12) + 0.5) / float(
            1 << 52
        )
        candidate = named_struct(
            {"score": acc["log_p"] - F.log(-F.log(uniform)), "count": count}
        )
        ratio = (
            (successes - count)
            / (count + 1)
            * (draws - count)
            / (failures - draws + count + 1)
        )
        best = F.greatest(acc["best"], candidate)
        return named_struct({"log_p": acc["log_p"] + F.log(ratio), "best": best})

    initial_best = named_struct({"score": F.lit(float("-inf")), "count": min_count})
    initial_state = named_struct({"log_p": F.lit(0.0), "best": initial_best})
    return F.aggregate(F.sequence(min_count, max_count), initial_state, update_argmax)[
        "best"
    ]["count"]


def allocate_quotas(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Split each ``source``'s ``quota`` among shards whose totals differ by at most one.

    Returns ``shard``, ``source``, ``first`` and ``count``: the shard is assigned ``count`` of the
    source's draws, starting at zero-based index ``first``. Each tree node is a range of shards with
    one such entry per source.
    """
    entry = named_struct(
        {"source": F.col("source"), "first": _zero(), "count": F.col("quota")}
    )
    nodes = quotas.agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    ).withColumns({"shard": _zero(), "shards": F.lit(num_shards).cast("long")})
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = _bisect_shard_ranges(nodes, seed)
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition("shard")
    return nodes.select("shard", F.inline("entries")).filter(F.col("count") > 0)


def _bisect_shard_ranges(nodes: DataFrame, seed: int) -> DataFrame:
    """Split each shard range in half, sampling the lower half's block count for each source in turn."""
    shard = F.col("shard")
    num_shards = F.col("shards")
    entries = F.col("entries")
    num_lower = F.shiftright(num_shards, 1)
    total = F.aggregate(entries["count"], _zero(), lambda acc, count: acc + count)
    lower_quota = F.call_function("div", total, num_shards) * num_lower + F.least(
        total % num_shards, num_lower
    )

    def sample_source(acc: Column, entry: Column) -> Column:
        draw_seed = F.xxhash64(F.lit(seed), shard, num_shards, entry["source"])
        return bind_once(
            hypergeometric(acc["left"], entry["count"], acc["wanted"], draw_seed),
            lambda count: named_struct(
                {
                    "left": acc["left"] - entry["count"],
                    "wanted": acc["wanted"] - count,
                    "counts": F.array_append(acc["counts"], count),
                }
            ),
        )

    def take_lower(entry: Column, count: Column) -> Column:
        return entry.withField("count", count)

    def take_upper(entry: Column, count: Column) -> Column:
        remainder = entry.withField("count", entry["count"] - count)
        return remainder.withField("first", entry["first"] + count)

    def build_child(first_shard: Column, size: Column, split_entry) -> Column:
        non_empty = F.filter(
            F.zip_with(entries, "drawn", split_entry), lambda entry: entry["count"] > 0
        )
        return named_struct(
            {"entries": non_empty, "shard": first_shard, "shards": size}
        )

    initial_state = named_struct(
        {"left": total, "wanted": lower_quota, "counts": F.array().cast("array<long>")}
    )
    children = [
        build_child(shard, num_lower, take_lower),
        build_child(shard + num_lower, num_shards - num_lower, take_upper),
    ]
    return (
        nodes.withColumn(
            "drawn",
            prevent_inlining(
                F.aggregate(entries, initial_state, sample_source)["counts"]
            ),
        )
        .select(F.inline(F.array(*children)))
        .filter(num_shards > 0)
    )


def _zero() -> Column:
    return F.lit(0).cast("long")
