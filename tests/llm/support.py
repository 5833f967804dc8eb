"""Test data and helpers for the corpus tests. All texts here are synthetic."""

import os
import random
import zlib
from collections.abc import Iterable
from functools import cache

import duckdb
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from aquifer.llm.corpus import TABLE_SCHEMAS
from aquifer.llm.tokenizer import DEFAULT_TOKENIZER_FILE
from aquifer.operators.columns import create_literal_df
from aquifer.sources.tables import get_table_location

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    " leading, trailing and\u00a0unbreakable  \n space \x1f ",
    "ÉCOLE école İstanbul ß 😀 漢字かな",
    "it's <|endoftext|> we'll 12345 \x00 \u2003 x \u0085 y",
    "12 34 ?!",
    "x" * 5000,
]


def generate_text(seed: int, n_words: int, vocab_size: int = 500) -> str:
    """Generate a text of synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(n_words))
    return " ".join(
        "w" + "".join("abcdefghjk"[int(digit)] for digit in str(word_id))
        for word_id in word_ids
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_literal_df(spark, rows, "doc_id bigint, text string").repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal or output columns."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*names, "_0", "c0", "a.b"))
    )


@cache
def plain_tokenizer(file: str = DEFAULT_TOKENIZER_FILE) -> Tokenizer:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(
    text: str | None, eos_id: int, file: str = DEFAULT_TOKENIZER_FILE
) -> list[int]:
    """Encode a text directly with the tokenizers library and append the EOS token ID."""
    return [
        *plain_tokenizer(file).encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]


def run_corpus_sql(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the tables in a corpus directory."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{get_table_location(data_dir, name)}'"
            )
        return connection.sql(sql).fetchall()
