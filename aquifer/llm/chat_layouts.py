"""Convert chat records with different layouts to canonical turns.

A record's schema fingerprint is a hash of its nested field paths. The first record with a fingerprint
selects a layout, which is a declarative mapping from paths to turns, and later records with that
fingerprint reuse the cached layout. Supporting a new source only requires a new :class:`ChatLayout`.

Paths use dots for nested fields and ``[]`` for list items, as in ``messages[].content``.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_hexdigest

from aquifer.llm.tasks import with_text_columns

Turn = tuple[str, str]

TURN_TYPE = pa.struct({"role": pa.string(), "text": pa.string()})
CONVERTED_SCHEMA = pa.schema(
    {"fingerprint": pa.string(), "layout": pa.string(), "turns": pa.list_(TURN_TYPE)}
)

# Cap the per-task cache, because records that use data as field names each have a different fingerprint.
MAX_LAYOUT_CACHE_SIZE = 100_000


@dataclass(frozen=True)
class TurnRule:
    """A rule for extracting one turn from a record, or one turn per item of the list at ``each``.

    The values at the ``text`` paths are joined by blank lines. The role is read from ``role_path`` if set,
    otherwise it is ``role``. Nulls are treated as empty. An ``optional`` turn is skipped if it has no text.
    """

    text: tuple[str, ...]
    role: str = ""
    role_path: str | None = None
    each: str = ""
    optional: bool = False


@dataclass(frozen=True)
class ChatLayout:
    """A turn mapping for records that have all ``required`` paths. ``roles`` maps source roles to canonical ones."""

    name: str
    required: tuple[str, ...]
    rules: tuple[TurnRule, ...]
    roles: Mapping[str, str] = field(default_factory=dict)

    def turns(self, record: object) -> Iterator[Turn]:
        for rule in self.rules:
            for item in _values(record, rule.each):
                role = (
                    "".join(_extract_texts(item, rule.role_path))
                    if rule.role_path
                    else rule.role
                )
                text = "\n\n".join(
                    part for path in rule.text for part in _extract_texts(item, path)
                )
                if text or not rule.optional:
                    yield self.roles.get(role, role), text


SYSTEM_PROMPT_RULE = TurnRule(("system", "system_prompt"), "system", optional=True)


def make_qa_layout(name: str, question: tuple[str, ...], answer: str) -> ChatLayout:
    """Build a layout for a single question and answer, preceded by an optional system prompt."""
    return ChatLayout(
        name,
        (question[0], answer),
        (
            SYSTEM_PROMPT_RULE,
            TurnRule(question, "user"),
            TurnRule((answer,), "assistant"),
        ),
    )


LAYOUTS = (
    ChatLayout(
        "messages",
        ("messages[].role", "messages[].content"),
        (
            SYSTEM_PROMPT_RULE,
            TurnRule(
                ("content", "content[].text"), role_path="role", each="messages[]"
            ),
        ),
    ),
    ChatLayout(
        "speakers",
        ("conversations[].from", "conversations[].value"),
        (
            SYSTEM_PROMPT_RULE,
            TurnRule(("value",), role_path="from", each="conversations[]"),
        ),
        {"human": "user", "gpt": "assistant", "bot": "assistant"},
    ),
    make_qa_layout("instruction_output", ("instruction", "input"), "output"),
    make_qa_layout("instruction_response", ("instruction", "context"), "response"),
    make_qa_layout("prompt_completion", ("prompt",), "completion"),
    make_qa_layout("prompt_response", ("prompt",), "response"),
    make_qa_layout("question_answer", ("question",), "answer"),
    ChatLayout(
        "single_turn", ("role", "text"), (TurnRule(("text",), role_path="role"),)
    ),
)


def with_turns(
    records: DataFrame,
    record: str = "record",
    layouts: Sequence[ChatLayout] = LAYOUTS,
    pinned: Mapping[str, ChatLayout] | None = None,
) -> DataFrame:
    """Add the ``fingerprint``, ``layout`` name and canonical ``turns`` for a column of JSON records.

    Each fingerprint uses its ``pinned`` layout, or else the matching layout with the most required paths
    (the first one on ties). If no layout matches, layout and turns are null. If the record is null or
    invalid JSON, the fingerprint is null too.
    """
    return with_text_columns(
        records,
        record,
        lambda: _TurnConverter(layouts, pinned or {}).convert,
        CONVERTED_SCHEMA,
    )


def field_paths(record: object) -> set[str]:
    """Return the path of every field in a record, at any depth and regardless of its value."""
    paths, stack = set(), [("", record)]
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            fields = [
                (f"{path}.{name}" if path else name, child)
                for name, child in value.items()
            ]
            paths.update(child_path for child_path, _ in fields)
            stack += fields
        elif isinstance(value, list):
            stack += [(f"{path}[]", item) for item in value]
    return paths


def schema_fingerprint(paths: set[str]) -> str:
    """Hash a record's field paths. The result is independent of values, field order and list lengths."""
    return xxh64_hexdigest(json.dumps(sorted(paths)).encode())


class _TurnConverter:
    def __init__(self, layouts: Sequence[ChatLayout], pinned: Mapping[str, ChatLayout]):
        self._layouts = layouts
        self._choices = dict(pinned)

    def convert(self, texts: list[str]) -> Iterator[tuple]:
        for text in texts:
            try:
                record = json.loads(text)
            except (ValueError, RecursionError):
                yield None, None, None
                continue
            paths = field_paths(record)
            fingerprint = schema_fingerprint(paths)
            layout = (
                self._choices[fingerprint]
                if fingerprint in self._choices
                else self._choose(fingerprint, paths)
            )
            yield (
                (fingerprint, layout.name, list(layout.turns(record)))
                if layout
                else (fingerprint, None, None)
            )

    def _choose(self, fingerprint: str, paths: set[str]) -> ChatLayout | None:
        candidates = (
            layout for layout in self._layouts if paths.issuperset(layout.required)
        )
        layout = max(candidates, key=lambda layout: len(layout.required), default=None)
        if len(self._choices) < MAX_LAYOUT_CACHE_SIZE:
            self._choices[fingerprint] = layout
        return layout


def _values(record: object, path: str) -> list:
    values = [record]
    for segment in filter(None, path.split(".")):
        if name := segment.removesuffix("[]"):
            values = [value.get(name) for value in values if isinstance(value, dict)]
        if segment.endswith("[]"):
            values = [
                item for value in values if isinstance(value, list) for item in value
            ]
    return values


def _extract_texts(record: object, path: str) -> Iterator[str]:
    for value in _values(record, path):
        if isinstance(value, int | float):
            yield json.dumps(value)
        elif value and isinstance(value, str):
            # JSON strings can contain lone surrogates, which cannot be encoded as UTF-8.
            yield value.encode(errors="replace").decode()
