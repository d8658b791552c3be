"""Secret scanning with regex rules, using a trigram index to prefilter candidate documents."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirline.llm.frames import (
    KEY,
    document_key,
    named_struct,
    materialize,
    join_document_results,
)
from weirline.llm.trigrams import (
    can_match_empty,
    build_inverted_index,
    select_documents,
    build_trigram_query,
)


@dataclass(frozen=True)
class SecretRule:
    """Detects one kind of secret as the leftmost, non-overlapping matches of a regex.

    A match whose capture ``group`` has fewer than ``min_chars`` characters is dropped. The pattern
    must have the same semantics in Python and Java.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0

    def __post_init__(self) -> None:
        if can_match_empty(self.pattern):
            raise ValueError(f"the pattern of {self.kind} can match the empty text")


# Assignments to credential-like names, cloud access key ids and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_chars=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("github_token", r"gh[opsru]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)bearer [A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s/@]{3,}@"),
)

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add a ``secrets`` column with the matches of all rules as ``(kind, start, end)`` spans.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Spans are sorted by
    start, then by rule order; spans of different kinds may overlap. Null and empty texts get an
    empty array, and duplicate rows get identical arrays.

    Each rule runs on the documents selected by its trigram query, or on all documents if its
    pattern has no required trigram. ``index`` may be a precomputed
    ``trigrams.build_inverted_index`` result for these documents; otherwise an index is built for
    the rules' trigrams.
    """
    queries = {rule.kind: build_trigram_query(rule.pattern) for rule in rules}
    if not rules or len(queries) < len(rules):
        raise ValueError("there must be rules, each of another kind")
    index_queries = {kind: query for kind, query in queries.items() if query.trigrams}
    if index is None:
        index = build_inverted_index(
            docs, set().union(*(query.trigrams for query in index_queries.values()))
        )
    candidates = materialize(select_documents(index, index_queries))

    def apply_rule(rule: SecretRule) -> Column:
        is_candidate = (
            F.array_contains("names", rule.kind)
            if rule.kind in index_queries
            else F.lit(True)
        )
        return F.when(
            is_candidate,
            F.when(F.col("text").rlike(rule.pattern), _match_lengths(rule)),
        )

    matches = (
        docs.select(document_key(), "text")
        .join(candidates, KEY, "left")
        .select(
            KEY, F.posexplode(F.array(*map(apply_rule, rules))).alias("rule", "matches")
        )
        .filter(F.col("matches").isNotNull())
        .dropDuplicates([KEY, "rule"])
    )
    empty_spans = F.array().cast(_SPANS_SCHEMA)
    return join_document_results(
        docs,
        materialize(_aggregate_spans(matches, [rule.kind for rule in rules])),
        lambda result: named_struct(
            {"secrets": F.coalesce(result["spans"], empty_spans)}
        ),
    )


def _match_lengths(rule: SecretRule) -> Column:
    """Return each match's preceding gap, its length and whether its group meets ``min_chars``.

    Spark only exposes the first match's position, so offsets are derived from a running sum of
    these lengths.
    """

    def get_lengths(texts: Column) -> Column:
        return F.transform(texts, lambda text: F.length(text))

    def extract_group(group_idx: int) -> Column:
        return F.regexp_extract_all("text", F.lit(rule.pattern), group_idx)

    return F.arrays_zip(
        get_lengths(F.split("text", rule.pattern)),
        get_lengths(extract_group(0)),
        F.transform(
            extract_group(rule.group), lambda text: F.length(text) >= rule.min_chars
        ),
    ).cast("array<struct<gap: long, length: long, counts: boolean>>")


def _aggregate_spans(matches: DataFrame, kinds: list[str]) -> DataFrame:
    running_window = Window.partitionBy(KEY, "rule").orderBy("nth")
    end = F.sum(F.col("match.gap") + F.col("match.length")).over(running_window)
    start = F.col("end") - F.col("match.length")
    span = named_struct(
        {"kind": F.lit(kinds)[F.col("rule")], "start": start, "end": F.col("end")}
    )
    sorted_spans = F.sort_array(
        F.collect_list(F.struct(start, "rule", span.alias("span")))
    )
    return (
        matches.select(KEY, "rule", F.posexplode("matches").alias("nth", "match"))
        .withColumn("end", end)
        .filter("match.counts")
        .groupBy(KEY)
        .agg(sorted_spans["span"].alias("spans"))
    )
