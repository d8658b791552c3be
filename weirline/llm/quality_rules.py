"""Line-level quality filters: remove non-prose lines and flag documents that lose too much text."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.llm.frames import WORD, bind_once, named_struct, with_struct_fields
from weirline.llm.words import (
    TokenizedTexts,
    batched_arrow_udf,
    coverage_mask,
    find_repeats,
    ngram_hashes,
    to_struct_array,
)

# Notices that sites put on every page.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)
# Link and button labels, matched against the whole line.
NAVIGATION_LABELS = (
    "about us",
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "sign in",
    "sign up",
    "skip to content",
)
RULES = ("navigation", "boilerplate", "punctuation")

_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*+(?:\s|$)|[。！？]"""
_NOISE = r"[#*$%&<>^~=_{}\\]++|[!?]{2,}+"
_MENU_SEPARATOR = r"[|›•·]| [>/»] "
_SYMBOL = r"[#*$%&|<>]"


@dataclass(frozen=True)
class LineRules:
    """Line filtering rules and the maximum fraction of a document they may remove.

    - *navigation*: the line is one of ``navigation_labels``, or two or more separators split it
      into entries of at most ``max_menu_entry_chars`` on average.
    - *boilerplate*: it contains one of ``boilerplate_phrases`` and has at most
      ``max_notice_chars``. Longer lines are treated as prose that only mentions the phrase.
    - *punctuation*: it has no sentence-ending punctuation, or symbols and repeated punctuation
      make up more than ``max_noise_share`` of it.
    """

    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    max_menu_entry_chars: int = 30
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_notice_chars: int = 200
    max_noise_share: float = 0.1
    max_lost_share: float = 0.5

    def failed_rule(self, line: Column) -> Column:
        """Return the name of the first rule the line fails, or null if it is prose or blank."""
        num_chars = F.length(line)
        num_separators = F.regexp_count(line, F.lit(_MENU_SEPARATOR))
        is_menu = num_separators >= F.greatest(
            F.lit(2), num_chars / self.max_menu_entry_chars - 1
        )
        is_label = line.rlike(
            rf"(?iU)^\W*+{_alternation_pattern(self.navigation_labels)}\W*+$"
        )
        has_phrase = line.rlike(
            rf"(?iu){_alternation_pattern(self.boilerplate_phrases)}"
        )
        num_noise_chars = num_chars - F.length(F.regexp_replace(line, _NOISE, ""))
        is_noisy = num_noise_chars > self.max_noise_share * num_chars
        return (
            F.when(~line.rlike(WORD), F.lit(None))
            .when(is_menu | is_label, "navigation")
            .when((num_chars <= self.max_notice_chars) & has_phrase, "boilerplate")
            .when(~line.rlike(_SENTENCE_END) | is_noisy, "punctuation")
        )


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Remove lines that fail a rule from ``text`` and flag which documents to keep.

    Adds ``n_navigation_lines``, ``n_boilerplate_lines``, ``n_punctuation_lines``, ``lost_share``
    (the fraction of characters removed) and ``kept``, which is true if a word remains and
    ``lost_share`` is at most ``rules.max_lost_share``. Blank lines are preserved. Null, empty or
    blank text is unchanged, with ``lost_share`` 0 and ``kept`` false. Rows are processed
    independently, without a shuffle, so ids and duplicate rows do not affect the result.
    """
    text = F.col("text")
    tagged_lines = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n"),
        lambda line: named_struct({"line": line, "rule": rules.failed_rule(line)}),
    )

    def join_valid_lines(lines: Column) -> Column:
        return F.array_join(F.filter(lines, lambda x: x["rule"].isNull())["line"], "\n")

    def count_failures(lines: Column, rule: str) -> Column:
        return F.size(F.filter(lines, lambda x: x["rule"] == rule)).cast("long")

    def build_result(lines: Column, cleaned: Column) -> Column:
        lost_share = F.coalesce(
            F.try_divide(F.length(text) - F.length(cleaned), F.length(text)), F.lit(0.0)
        )
        return named_struct(
            {
                "text": F.when(text.isNotNull(), cleaned),
                **{f"n_{rule}_lines": count_failures(lines, rule) for rule in RULES},
                "lost_share": lost_share,
                "kept": cleaned.rlike(WORD) & (lost_share <= rules.max_lost_share),
            }
        )

    result = bind_once(
        tagged_lines,
        lambda lines: bind_once(join_valid_lines(lines), partial(build_result, lines)),
    )
    return with_struct_fields(docs, result)


def with_text_statistics(docs: DataFrame, window: int = 5) -> DataFrame:
    """Add the counts used by document-level filters; all are 0 for null or empty text.

    Adds ``n_words``; ``word_chars``, the code points in those words; ``n_repeat_words``, the words
    covered by a ``window``-word n-gram that occurs more than once in the text; ``n_symbols``, the
    characters in ``#*$%&|<>``; and ``n_dup_lines``, the non-blank duplicates of earlier lines.
    """
    word_stats_udf = batched_arrow_udf(
        partial(_word_statistics, window=window),
        "n_words long, word_chars long, n_repeat_words long",
    )
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    num_dup_lines = bind_once(
        lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )
    return with_struct_fields(docs, word_stats_udf("text")).withColumns(
        {
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)).cast("long"),
            "n_dup_lines": num_dup_lines.cast("long"),
        }
    )


def _word_statistics(texts: pa.Array, window: int) -> pa.Array:
    words = TokenizedTexts(texts)
    starts = words.window_starts(window)
    repeat_idx, earlier_idx = find_repeats(
        ngram_hashes(words.hashes, window)[starts], words.owner[starts]
    )
    repeat_starts = starts[np.concatenate([repeat_idx, earlier_idx])]
    in_repeat = coverage_mask(len(words.owner), repeat_starts, repeat_starts + window)
    is_char_start = (words.data != ord(" ")) & (words.data & 0xC0 != 0x80)
    return to_struct_array(
        n_words=words.counts,
        word_chars=np.add.reduceat(is_char_start, words.origins[:-1], dtype=np.int64),
        n_repeat_words=np.bincount(words.owner[in_repeat], minlength=len(texts)),
    )


def _alternation_pattern(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"
