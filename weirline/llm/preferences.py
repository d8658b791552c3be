"""Format conversation pairs for preference training as one prompt and two completions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirline.llm.frames import named_struct

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opener``, role, ``divider``, text, ``closer`` and ``gap``.

    The loss is computed on the text and closer of turns whose role is in ``trained_roles``.
    """

    opener: str = "<|im_start|>"
    divider: str = "\n"
    closer: str = "<|im_end|>"
    gap: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    missing_role: str = "unknown"


def format_preferences(
    chosen: DataFrame, rejected: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Pair two tables of turns (``conv_id``, ``turn``, ``role``, ``text``) by conversation.

    The longest common prefix of turns is rendered once, as ``prompt``. The remaining turns form
    ``chosen`` and ``rejected``, so the prompt followed by either completion is that side's full
    conversation. ``chosen_mask`` and ``rejected_mask`` list the loss spans as ``[start, end)`` code
    point offsets into the completion. ``n_<part>_turns`` is the turn count of each of the three parts.

    Returns one row per id, with a ``status`` indicating whether it is usable for training: ``ok``,
    ``missing_side``, ``identical``, ``nothing_to_train`` (a mask is empty) or ``marker_in_text``
    (a text or role contains the opener or closer, and could inject another turn).

    Turns are sorted by number, nulls last, then by role and text, and are compared by sorted
    position rather than by number. Duplicate rows count once. A null text becomes empty, a null role
    becomes ``template.missing_role``, and null ids form one conversation. Other columns are ignored.
    """
    turns = _normalize_turns(chosen, "chosen", template).union(
        _normalize_turns(rejected, "rejected", template)
    )
    # Merge duplicate rows and turns shared by both sides before repartitioning by conversation.
    side_flags = [F.bool_or(F.col("side") == side).alias(side) for side in _SIDES]
    merged = (
        turns.groupBy("conv_id", "turn", "role", "text")
        .agg(*side_flags)
        .repartition("conv_id")
    )
    sides = F.array_compact(F.array(*(F.when(F.col(side), side) for side in _SIDES)))
    labeled_turns = _with_part(merged.withColumn("side", F.explode(sides)))
    pairs = (
        _with_rendered_turns(labeled_turns, template)
        .groupBy("conv_id")
        .agg(*_pair_columns(template))
    )
    return pairs.withColumn("status", _pair_status()).drop("has_marker")


def _normalize_turns(
    conversations: DataFrame, side: str, template: ChatTemplate
) -> DataFrame:
    return conversations.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit(template.missing_role)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.lit(side).alias("side"),
    )


def _with_part(turns: DataFrame) -> DataFrame:
    """Assign each turn to the prompt or its side's completion, keeping one copy of the prompt."""
    order_cols = (F.col("turn").asc_nulls_last(), "role", "text")
    position = F.row_number().over(
        Window.partitionBy("conv_id", "side").orderBy(*order_cols)
    )
    is_unmatched = (
        F.count("*").over(Window.partitionBy("conv_id", "position", "role", "text"))
        == 1
    )
    first_mismatch = F.min(F.when(F.col("alone"), F.col("position"))).over(
        Window.partitionBy("conv_id")
    )
    return (
        turns.withColumn("position", position)
        .withColumn("alone", is_unmatched)
        .withColumn(
            "part",
            F.when(F.col("position") >= first_mismatch, F.col("side")).otherwise(
                "prompt"
            ),
        )
        .filter((F.col("part") != "prompt") | (F.col("side") == "chosen"))
    )


def _with_rendered_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Add each turn's ``rendered`` string and the ``span`` of its text and closer within its part."""
    body = F.concat("text", F.lit(template.closer))
    header = F.concat(F.lit(template.opener), "role", F.lit(template.divider))
    cumulative_window = Window.partitionBy("conv_id", "part").orderBy("position")
    end = F.sum(F.length("rendered")).over(cumulative_window) - len(template.gap)
    rendered = turns.withColumn("rendered", F.concat(header, body, F.lit(template.gap)))
    return rendered.withColumn(
        "span", named_struct({"start": end - F.length(body), "end": end})
    )


def _pair_columns(template: ChatTemplate) -> list[Column]:
    def collect_ordered(condition: Column, value_col: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(condition, F.struct("position", value_col)))
        )[value_col]

    part = F.col("part")
    part_names = ("prompt", *_SIDES)
    is_trained_role = F.col("role").isin(*template.trained_roles)
    markers = F.lit(
        [marker for marker in (template.opener, template.closer) if marker.strip()]
    )
    has_marker = F.exists(
        markers, lambda x: F.contains("text", x) | F.contains("role", x)
    )
    return [
        *(
            F.array_join(collect_ordered(part == name, "rendered"), "").alias(name)
            for name in part_names
        ),
        *(
            collect_ordered((part == side) & is_trained_role, "span").alias(
                f"{side}_mask"
            )
            for side in _SIDES
        ),
        *(F.count_if(part == name).alias(f"n_{name}_turns") for name in part_names),
        F.bool_or(has_marker).alias("has_marker"),
    ]


def _pair_status() -> Column:
    turn_counts = [F.col(f"n_{side}_turns") for side in _SIDES]
    return (
        F.when(F.col("n_prompt_turns") + F.least(*turn_counts) == 0, "missing_side")
        .when(F.greatest(*turn_counts) == 0, "identical")
        .when(
            F.least(*(F.size(f"{side}_mask") for side in _SIDES)) == 0,
            "nothing_to_train",
        )
        .when(F.col("has_marker"), "marker_in_text")
        .otherwise("ok")
    )
