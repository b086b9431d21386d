"""Normalize chat records to a canonical turn schema using field-path fingerprints.

A JSON record's leaf paths, such as ``messages[].role``, identify its layout regardless of key
order or message count. The hash of these paths selects a ``Layout``, a declarative field mapping.
Each task caches the selected layout by fingerprint.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.frames import Columns, with_computed_columns

TURNS = "array<struct<role: string, text: string>>"
TURNS_PER_PART = 256
_FINGERPRINT_CACHE_SIZE = 10_000


@dataclass(frozen=True)
class Turn:
    """Mapping for one turn, whose text joins the values at the ``texts`` paths with blank lines.

    The role is read from ``role_path`` if set, and is ``role`` otherwise. An ``optional`` turn is
    skipped when its text is empty.
    """

    texts: tuple[str, ...]
    role: str = ""
    role_path: str | None = None
    optional: bool = False


@dataclass(frozen=True)
class ForEach:
    """Mapping that applies ``turns`` to each element of the list at ``path``, by relative path."""

    path: str
    turns: tuple[Turn, ...]


@dataclass(frozen=True)
class Layout:
    """Mapping for records that contain every path in ``needs``; ``roles`` renames source roles."""

    name: str
    needs: tuple[str, ...]
    steps: tuple[Turn | ForEach, ...]
    roles: Mapping[str, str] = field(default_factory=dict)


_SYSTEM = Turn(("system", "system_prompt"), "system", optional=True)

# Common instruction and chat layouts. The first whose required paths are all present is used.
LAYOUTS = (
    Layout(
        "messages",
        ("messages[].role",),
        (
            _SYSTEM,
            ForEach(
                "messages[]", (Turn(("content", "content[].text"), role_path="role"),)
            ),
        ),
    ),
    Layout(
        "speakers",
        ("conversations[].from", "conversations[].value"),
        (_SYSTEM, ForEach("conversations[]", (Turn(("value",), role_path="from"),))),
        roles={"human": "user", "gpt": "assistant"},
    ),
    Layout(
        "parts",
        ("contents[].role", "contents[].parts[].text"),
        (
            Turn(("system_instruction.parts[].text",), "system", optional=True),
            ForEach("contents[]", (Turn(("parts[].text",), role_path="role"),)),
        ),
        roles={"model": "assistant"},
    ),
    Layout(
        "instruction",
        ("instruction", "output"),
        (
            _SYSTEM,
            Turn(("instruction", "input"), "user"),
            Turn(("output",), "assistant"),
        ),
    ),
    Layout(
        "exchanges",
        ("prompt", "response"),
        (
            _SYSTEM,
            ForEach(
                "history[]",
                (Turn(("prompt",), "user"), Turn(("response",), "assistant")),
            ),
            Turn(("prompt",), "user"),
            Turn(("response",), "assistant"),
        ),
    ),
    Layout(
        "completion",
        ("prompt", "completion"),
        (_SYSTEM, Turn(("prompt",), "user"), Turn(("completion",), "assistant")),
    ),
)


def normalize_turns(df: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` from the JSON ``record``, without a shuffle.

    Null texts and roles become empty strings; numbers and booleans are serialized as JSON. A
    record that matches no layout gets a fingerprint and null ``layout`` and ``turns``. Null or
    invalid JSON gives null in all three columns. Rows are never dropped or deduplicated. Other
    columns pass through, except that the new columns replace any with the same name.
    """
    cache: dict[str, Layout | None] = {}

    def normalize_record(raw_json: str | None) -> tuple:
        try:
            record = json.loads(raw_json)
            paths = set(field_paths(record))
        except (TypeError, ValueError, RecursionError):
            return None, None, None
        fingerprint = xxhash.xxh3_64_hexdigest(json.dumps(sorted(paths)))
        if fingerprint not in cache:
            if len(cache) == _FINGERPRINT_CACHE_SIZE:
                cache.clear()
            cache[fingerprint] = next(
                (spec for spec in layouts if paths >= set(spec.needs)), None
            )
        if (layout := cache[fingerprint]) is None:
            return fingerprint, None, None
        return (
            fingerprint,
            layout.name,
            list(_extract_turns(record, layout.steps, layout.roles)),
        )

    def normalize_chunk(chunk: pa.RecordBatch) -> Columns:
        return list(zip(*map(normalize_record, chunk["record"].to_pylist())))

    schema = f"fingerprint string, layout string, turns {TURNS}"
    return with_computed_columns(df, normalize_chunk, schema, by="record")


def layout_report(normalized_df: DataFrame) -> DataFrame:
    """Count records per fingerprint, with an example. A null layout needs a new mapping."""
    return normalized_df.groupBy("fingerprint", "layout").agg(
        F.count("*").alias("records"), F.min("record").alias("example")
    )


def turn_part_index(turns_per_part: int = TURNS_PER_PART) -> Column:
    """Return the conversation part index for a row's ``turn`` number; nulls sort last."""
    last_part = F.lit(2**63 - 1)
    return F.coalesce(F.expr(f"turn div {turns_per_part:d}"), last_part).alias("part")


def group_turns(df: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Aggregate ``turn``, ``role`` and ``text`` into ``turns`` per ``conv_id`` and ``part``.

    Conversations are split into parts by turn number so that each part fits in a task. Null texts
    and roles become empty strings. Null turn numbers sort last, ties are broken by role and text,
    and duplicate rows produce duplicate turns. Other columns are ignored.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", role, text)))
    turns = F.transform(sorted_turns, lambda turn: turn.dropFields("turn")).alias(
        "turns"
    )
    return df.groupBy("conv_id", turn_part_index(turns_per_part)).agg(turns)


def field_paths(value, path: str = "") -> Iterator[str]:
    """Yield the path of every leaf value in a parsed record, including empty containers."""
    if isinstance(value, dict) and value:
        for key, child in value.items():
            yield from field_paths(child, f"{path}.{key}" if path else key)
    elif isinstance(value, list) and value:
        for child in value:
            yield from field_paths(child, f"{path}[]")
    else:
        yield path


def _extract_turns(
    record, steps: Sequence[Turn | ForEach], role_map: Mapping[str, str]
) -> Iterator[tuple]:
    for step in steps:
        if isinstance(step, ForEach):
            for element in _values_at(record, step.path):
                yield from _extract_turns(element, step.turns, role_map)
        elif (text := _text_at(record, step.texts)) or not step.optional:
            role = _text_at(record, [step.role_path]) if step.role_path else step.role
            yield role_map.get(role, role), text


def _values_at(record, path: str) -> list:
    values = [record]
    for segment in path.split("."):
        key = segment.removesuffix("[]")
        values = [
            value[key] for value in values if isinstance(value, dict) and key in value
        ]
        if key != segment:
            values = [
                child for value in values if isinstance(value, list) for child in value
            ]
    return values


def _text_at(record, paths: Sequence[str]) -> str:
    values = (value for path in paths for value in _values_at(record, path))
    scalars = (
        value
        for value in values
        if isinstance(value, str | int | float) and value != ""
    )
    text = "\n\n".join(
        value if isinstance(value, str) else json.dumps(value) for value in scalars
    )
    # JSON allows unpaired surrogates, which cannot be encoded as UTF-8.
    return text.encode(errors="replace").decode()
