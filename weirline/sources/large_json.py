"""Shrink JSON objects to fit Spark's parser limits without changing how they are decoded.

Spark's parser rejects long numbers and field names, deep nesting, and duplicate keys in nested
objects, even though all of these are valid JSON.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Collection

# Payloads up to this length cannot exceed the parser's size or nesting depth limits.
MAX_SAFE_LENGTH = 900

_TOKEN = re.compile(
    r"""(?P<s>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")"""
    r"|(?P<v>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null)"
    r"|[][{}:,]|(?P<error>[^ \t\r\n])"
)
# Matches the token types of an object or array: `s` is a string, `v` any other complete value.
_CONTAINER = re.compile(r"\{(?:s:[sv](?:,s:[sv])*+)?\}|\[(?:[sv](?:,[sv])*+)?\]")


def shrink_payload(payload: str | None, field_names: Collection[str]) -> str | None:
    """Prune a JSON object to ``field_names``, adding one placeholder if it has unknown fields.

    Nested values are replaced with ``[]`` and long numbers are rounded. Returns ``None`` unless
    the payload is exactly one valid JSON object.
    """
    tokens = payload and _top_level_tokens(payload)
    if not tokens or tokens[0] != "{":
        return None
    fields = dict(zip(map(json.loads, tokens[1:-1:4]), tokens[3::4], strict=True))
    known_fields = [
        f"{json.dumps(name)}:{_shorten_value(fields[name])}"
        for name in field_names
        if name in fields
    ]
    placeholder = ['"":null'] if len(known_fields) < len(fields) else []
    return "{" + ",".join(known_fields + placeholder) + "}"


def _top_level_tokens(text: str) -> list[str] | None:
    """Tokenize one JSON object or array, collapsing nested ones to ``[]``; ``None`` if invalid."""
    stack: list[list[tuple[str, str]]] = [[]]
    container_tokens = []
    for token in _TOKEN.finditer(text):
        token_type = token.lastgroup or token[0]
        if token_type == "error":
            return None
        if token_type in "{[":
            stack.append([])
        stack[-1].append((token_type, token[0]))
        if token_type in "]}":
            container_tokens = stack.pop()
            if not _CONTAINER.fullmatch(
                "".join(token_type for token_type, _ in container_tokens)
            ):
                return None
            stack[-1].append(("v", "[]"))
    return (
        [token for _, token in container_tokens] if stack == [[("v", "[]")]] else None
    )


def _shorten_value(value: str) -> str:
    if value.startswith('"') or len(value) <= MAX_SAFE_LENGTH:
        return value
    return repr(float(value)) if math.isfinite(float(value)) else "1e999"
