"""Detect benchmark contamination in documents using approximate string matching.

If a passage is within k edits of an item, at least one of any k + 1 disjoint segments of the item appears
in the passage unchanged. A single Aho-Corasick pass finds exact segment matches, and only the words around
each match are verified with Myers' bit-parallel algorithm ("A fast bit-vector algorithm for approximate
string matching", 1999). There are no false negatives or false positives with respect to the edit threshold.

Edit distance is word-level: an edit inserts, deletes or substitutes one word. Case and punctuation are ignored.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from functools import partial, reduce
from itertools import pairwise

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, size

from aquifer.functions.sql_text import quoted
from aquifer.llm.characters import (
    CharacterNormalizer,
    normalize_unicode,
    word_character,
)
from aquifer.llm.tasks import (
    TextProcessor,
    select_id_and_text,
    filter_by_text,
    sanitize_text,
    with_text_columns,
)
from aquifer.operators.sequences import with_exclusive_cumsum
from aquifer.settings import Setting
from aquifer.sources.storage import checkpoint

# An item of n words matches with up to floor(n * ERROR_RATE) edits.
ERROR_RATE = 0.2

# Shorter items appear in uncontaminated text by chance, so they must match the entire text.
MIN_ITEM_WORDS = 5

# Bytes of benchmark text per automaton. A larger benchmark requires one document scan per chunk.
BENCHMARK_CHUNK_BYTES = Setting("spark.aquifer.llm.benchmarkBytes", 4 << 20)

LEAK_TYPE = pa.struct(
    dict.fromkeys(("item_id", "item_words", "distance", "end_word"), pa.int64())
)
LEAKS_SCHEMA = pa.schema({"leaks": pa.list_(LEAK_TYPE)})

_normalizer = CharacterNormalizer(word_character)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Return one row per document and benchmark item that match within the item's edit threshold.

    The columns are ``doc_id``, ``item_id``, ``item_words``, the minimum edit ``distance``, and ``end_word``,
    the word offset in the document at which the first passage with that distance ends. An item shorter
    than ``MIN_ITEM_WORDS`` matches only a text consisting of exactly its words. Null and empty texts never
    match, on either side. Benchmark items are deduplicated but documents are not; documents with a null id
    are dropped.
    """
    docs_df = select_id_and_text(docs, id, text)
    chunk_results = (
        with_text_columns(
            docs_df,
            "text",
            partial(_create_leak_processor, chunk, error_rate),
            LEAKS_SCHEMA,
        )
        for chunk in _broadcast_benchmark_chunks(benchmark, item_id, item_text)
    )
    return reduce(
        DataFrame.union, (df.select("doc_id", inline("leaks")) for df in chunk_results)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Drop rows whose text matches a benchmark item, as defined by :func:`find_leaks`. All columns are preserved."""
    for chunk in _broadcast_benchmark_chunks(benchmark, item_id, item_text):
        docs = filter_by_text(
            docs,
            text,
            partial(_create_leak_processor, chunk, error_rate),
            LEAKS_SCHEMA,
            size("leaks") == 0,
        )
    return docs


def find_closest_match(pattern: Sequence[str], words: Iterable[str]) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any span of ``words``, and the first such span's end."""
    match_masks = defaultdict(int)
    for position, word in enumerate(pattern):
        match_masks[word] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, word in enumerate(words, 1):
        match_mask = match_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


class LeakFinder:
    """Approximate matcher backed by an Aho-Corasick index of benchmark item segments."""

    def __init__(
        self, items: Iterable[tuple[int | None, str]], error_rate: float = ERROR_RATE
    ):
        if not 0 <= error_rate < 1:
            raise ValueError(
                f"the error rate must be at least 0 and below 1, got {error_rate}"
            )
        self._items = []
        self._short_items = defaultdict(list)
        segment_index = defaultdict(list)
        for item_id, text in items:
            normalized = _normalizer.spaced(normalize_unicode(text))
            words = normalized.split()
            if len(words) >= MIN_ITEM_WORDS:
                max_edits = math.floor(Fraction(str(error_rate)) * len(words))
                for start, stop in pairwise(
                    len(words) * i // (max_edits + 1) for i in range(max_edits + 2)
                ):
                    segment_index[f" {' '.join(words[start:stop])} "].append(
                        (len(self._items), stop)
                    )
                self._items.append((item_id, words, max_edits))
            elif words:
                self._short_items[normalized].append(
                    (item_id, len(words), 0, len(words))
                )
        self._pieces = ahocorasick.Automaton()
        for segment, postings in segment_index.items():
            self._pieces.add_word(segment, postings)
        self._pieces.make_automaton()

    def leaks(self, text: str) -> list[tuple[int | None, int, int, int]]:
        """Return the id, word count, edit distance and end offset of each item found in ``text``."""
        normalized = _normalizer.spaced(normalize_unicode(text))
        alignments = self._alignments(normalized)
        words = normalized.split() if alignments else []
        matches = list(self._short_items.get(normalized, ()))
        for item_idx, starts in sorted(alignments.items()):
            item_id, pattern, max_edits = self._items[item_idx]
            windows = _merge_ranges(
                (max(start - max_edits, 0), start + len(pattern) + max_edits)
                for start in sorted(starts)
            )
            candidates = (
                (find_closest_match(pattern, words[low:high]), low)
                for low, high in windows
            )
            distance, end = min(
                (distance, low + end) for (distance, end), low in candidates
            )
            if distance <= max_edits:
                matches.append((item_id, len(pattern), distance, end))
        return matches

    def _alignments(self, normalized: str) -> dict[int, set[int]]:
        """Map each item with a segment match to its candidate start offsets in words, assuming no edits."""
        alignments = defaultdict(set)
        n_words = 0
        prev_end = 0
        for end, postings in self._pieces.iter(normalized) if self._items else ():
            n_words = n_words + normalized.count(" ", prev_end, end)
            prev_end = end
            for item_idx, stop in postings:
                alignments[item_idx].add(n_words - stop)
        return alignments


def _merge_ranges(ranges: Iterator[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    low, high = next(ranges)
    for start, stop in ranges:
        if start > high:
            yield low, high
            low = start
        high = stop
    yield low, high


def _broadcast_benchmark_chunks(
    benchmark: DataFrame, item_id: str, item_text: str
) -> Iterator[Broadcast]:
    """Deduplicate the items and broadcast them in chunks of at most ``BENCHMARK_CHUNK_BYTES`` plus one item."""
    spark = benchmark.sparkSession
    items_df = benchmark.select(
        col(quoted(item_id)).cast("long").alias("item_id"),
        sanitize_text(item_text).alias("text"),
    )
    sized_df = items_df.distinct().selectExpr(
        "*", "xxhash64(text) AS hash", "octet_length(text) + 16L AS size"
    )
    offsets_df = with_exclusive_cumsum(
        checkpoint(sized_df), "before", "size", ["item_id", "hash"]
    )
    chunked_df = checkpoint(
        offsets_df.selectExpr(
            "item_id",
            "text",
            f"before div {BENCHMARK_CHUNK_BYTES.read(spark)} AS portion",
        )
    )
    for chunk_id in range(
        chunked_df.selectExpr("coalesce(max(portion), 0)").first()[0] + 1
    ):
        rows = chunked_df.filter(col("portion") == chunk_id).drop("portion").collect()
        if rows or not chunk_id:
            yield spark.sparkContext.broadcast(list(map(tuple, rows)))


def _create_leak_processor(portion: Broadcast, error_rate: float) -> TextProcessor:
    finder = LeakFinder(portion.value, error_rate)
    return lambda texts: ((finder.leaks(text),) for text in texts)
