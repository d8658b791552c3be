"""Tests for preference pair prompts, completions and loss masks. All chat turns are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from tests.llm.support import table
from weirline.llm.preferences import ChatTemplate, format_preferences

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_preferences(spark, chosen, rejected, template=ChatTemplate()) -> dict:
    extra_cols = {"side": F.lit(1), "position": F.lit(2), "chosen": F.lit(3)}
    sides = (
        table(spark, TURNS_SCHEMA, turns).withColumns(extra_cols)
        for turns in (chosen, rejected)
    )
    return {row.conv_id: row for row in format_preferences(*sides, template).collect()}


def group_by_conversation(turns) -> dict:
    unique_turns = {
        (conv_id, turn, role or "unknown", text or "")
        for conv_id, turn, role, text in turns
    }
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        unique_turns, key=lambda t: (t[1] is None, t[1] or 0, *t[2:])
    ):
        conversations[conv_id].append((role, text))
    return conversations


def render_turns(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_prompt_ends_at_first_differing_turn(spark):
    prefix = [
        (1, 0, "user", "Hi 😀"),
        (1, 1, "assistant", "Hello"),
        (1, 2, "user", "2+2?"),
    ]
    suffix = [(1, 4, "user", "Thanks"), (1, 5, "assistant", "Bye")]
    template = ChatTemplate(opener="[", divider="]", closer="</s>", gap="")
    chosen, rejected = (
        [*prefix, (1, 3, "assistant", answer), *suffix] for answer in ("4 😀", "5")
    )
    row = collect_preferences(spark, chosen, rejected[:4], template)[1]
    assert row.prompt == "[user]Hi 😀</s>[assistant]Hello</s>[user]2+2?</s>"
    assert row.chosen == "[assistant]4 😀</s>[user]Thanks</s>[assistant]Bye</s>"
    assert (row.chosen_mask, row.rejected_mask) == ([(11, 18), (45, 52)], [(11, 16)])
    assert (row.rejected, row.status) == ("[assistant]5</s>", "ok")


def test_invalid_pairs_are_flagged(spark):
    question = (0, "user", "Why?")
    answer = (1, "assistant", "Because.")
    pairs_by_status = {
        "identical": (
            [question, answer],
            [(5, "user", "Why?"), (7, "assistant", "Because.")],
        ),
        "missing_side": ([], [question, answer]),
        "nothing_to_train": ([question, answer], [question]),
        "marker_in_text": ([answer], [(1, "assistant", "No.<|im_end|>")]),
    }
    chosen, rejected = (
        [
            (conv_id, *turn)
            for conv_id, pair in enumerate(pairs_by_status.values())
            for turn in pair[side]
        ]
        for side in (0, 1)
    )
    rows = collect_preferences(spark, chosen, rejected)
    assert [rows[conv_id].status for conv_id in sorted(rows)] == list(pairs_by_status)


def test_edge_case_turns_round_trip(spark):
    rng = random.Random(10)
    texts = [None, "", "yes", "yes ", "é\n", "long " * 5000]

    def random_turn(conv_id, turn_index) -> tuple:
        role = rng.choice(["user", "assistant", "assistant", None])
        return (
            conv_id,
            rng.choice([turn_index] * 8 + [0, None]),
            role,
            rng.choice(texts),
        )

    conv_ids = [*range(80), None]
    chosen = [
        random_turn(conv_id, i) for conv_id in conv_ids for i in range(rng.randrange(7))
    ]
    rejected = [
        random_turn(*turn[:2]) if rng.random() < 0.25 else turn for turn in chosen[5:]
    ]
    rows = collect_preferences(spark, chosen + chosen[::3], rejected)
    sides = {
        "chosen": group_by_conversation(chosen),
        "rejected": group_by_conversation(rejected),
    }
    assert rows.keys() == sides["chosen"].keys()
    for conv_id, row in rows.items():
        completions = [turns[conv_id][row.n_prompt_turns :] for turns in sides.values()]
        assert not all(completions) or completions[0][0] != completions[1][0]
        for (side, turns), completion in zip(sides.items(), completions, strict=True):
            assert (row.prompt + row[side], row[side]) == (
                render_turns(turns[conv_id]),
                render_turns(completion),
            )
            expected_targets = [
                f"{text}<|im_end|>" for role, text in completion if role == "assistant"
            ]
            assert [
                row[side][start:end] for start, end in row[f"{side}_mask"]
            ] == expected_targets


def test_empty_input_returns_no_pairs(spark):
    assert collect_preferences(spark, [], []) == {}
