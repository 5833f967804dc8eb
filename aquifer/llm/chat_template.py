"""Render canonical turns as training text that round-trips losslessly.

A turn is ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a line feed. Roles and texts
are escaped by inserting one backslash between ``<`` and ``|`` (even if backslashes are already there).
This prevents special-token injection and leaves the rest of the text unchanged.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, lit

from aquifer.functions.sql_text import quoted
from aquifer.llm.chat_layouts import LAYOUTS, ChatLayout, Turn, with_turns
from aquifer.llm.tasks import Batches, select_id_and_text, map_batches

START, END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"

# Conversations are split on record boundaries, at every multiple of MAX_PART_RECORDS in the order column
# and whenever the text reaches MAX_PART_CHARS, so that no conversation has to fit in one task or one row.
MAX_PART_RECORDS = 1024
MAX_PART_CHARS = 1 << 20

SPAN_TYPE = pa.struct({"start": pa.int64(), "stop": pa.int64()})
FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "piece": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(SPAN_TYPE),
    }
)
DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)

_MARKER_START_PATTERN = re.compile(r"<(?=\\*+\|)")
_ESCAPED_MARKER_START_PATTERN = re.compile(r"<\\(?=\\*+\|)")


def format_conversations(
    records: DataFrame,
    id: str = "conv_id",
    record: str = "record",
    order: str | None = None,
    layouts: Sequence[ChatLayout] = LAYOUTS,
    part_records: int | None = MAX_PART_RECORDS,
) -> DataFrame:
    """Convert JSON records of any known layout and render each conversation with the chat template.

    A record holds either a whole conversation or the segment at an integer ``order``. Null orders sort
    last, ties are broken by role and text, and duplicates are kept. Records without an id or a known
    layout are dropped; use :func:`with_turns` to identify them.

    The result has ``conv_id``, ``text`` and ``loss_spans``, the code point ranges of the assistant's
    text. A very long conversation spans several rows, to be concatenated in order of ``part`` (nulls
    last) and ``piece``. With ``part_records=None`` those rows are consecutive within one partition.
    """
    position = (col(quoted(order)) if order else lit(0)).cast("long").alias("position")
    turns_df = with_turns(
        select_id_and_text(records, id, record, position), "text", layouts
    ).filter("turns IS NOT NULL")
    part_expr = f"position div {part_records}" if part_records else "0L"
    rows = turns_df.selectExpr(
        "doc_id AS conv_id", f"{part_expr} AS part", "position", "turns"
    )
    sorted_df = rows.repartition("conv_id", "part").sortWithinPartitions(
        "conv_id", asc_nulls_last("position"), "turns"
    )
    return map_batches(
        sorted_df,
        lambda batches: _to_column_batches(_format_rows(_rows(batches))),
        FORMATTED_SCHEMA,
    )


def compute_round_trip_digests(
    records: DataFrame,
    id: str = "conv_id",
    record: str = "record",
    order: str | None = None,
) -> DataFrame:
    """Format the conversations, parse the output back, and hash each one's turns and loss-span text.

    ``turns_sha256`` covers the role, a line feed, the text and a line feed of each turn. SHA-256 is
    sequential, so all pieces of a conversation stream through one task, in bounded memory.
    """
    formatted_df = format_conversations(records, id, record, order, part_records=None)
    return map_batches(
        formatted_df,
        lambda batches: _to_column_batches(_compute_digests(_rows(batches))),
        DIGEST_SCHEMA,
    )


def escape(text: str) -> str:
    return _MARKER_START_PATTERN.sub(r"<\\", text)


def unescape(text: str) -> str:
    return _ESCAPED_MARKER_START_PATTERN.sub("<", text)


def render(turns: Iterable[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """Apply the chat template to the turns, returning the text and the span of each assistant message."""
    parts, spans, offset = [], [], 0
    for role, text in turns:
        header = START + escape(role).replace("%", "%25").replace("\n", "%0A") + "\n"
        body = escape(text)
        if role == TRAINED_ROLE:
            spans.append((offset + len(header), offset + len(header) + len(body)))
        parts += header, body, END
        offset += len(header) + len(body) + len(END)
    return "".join(parts), spans


def parse(formatted: str) -> list[Turn]:
    """Parse the output of :func:`render` back into turns. Raises ``ValueError`` for malformed text."""
    prefix, *blocks = formatted.split(START)
    if prefix or not all(block.endswith(END) for block in blocks):
        raise ValueError("the text is not a sequence of whole turns")
    split_blocks = (block.removesuffix(END).partition("\n") for block in blocks)
    return [(unescape(unquote(role)), unescape(text)) for role, _, text in split_blocks]


def _format_rows(rows: Iterator[dict]) -> Iterator[tuple]:
    for (conv_id, part), records in groupby(rows, itemgetter("conv_id", "part")):
        turns, size, piece = [], 0, 0
        for record in records:
            if size >= MAX_PART_CHARS:
                yield conv_id, part, piece, *render(turns)
                turns, size, piece = [], 0, piece + 1
            turns += map(itemgetter("role", "text"), record["turns"])
            size += sum(
                len(turn["text"]) + len(START + END) for turn in record["turns"]
            )
        yield conv_id, part, piece, *render(turns)


def _compute_digests(rows: Iterator[dict]) -> Iterator[tuple]:
    for conv_id, pieces in groupby(rows, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        n_chars = 0
        for piece in pieces:
            turns = parse(piece["text"])
            loss_text = "".join(
                unescape(piece["text"][span["start"] : span["stop"]])
                for span in piece["loss_spans"]
            )
            turns_hash.update(
                "".join(f"{role}\n{text}\n" for role, text in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns = n_turns + len(turns)
            loss_chars = loss_chars + len(loss_text)
            n_chars = n_chars + len(piece["text"])
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), n_chars


def _rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _to_column_batches(rows: Iterator[tuple]):
    return (zip(*batch) for batch in batched(rows, 64))
