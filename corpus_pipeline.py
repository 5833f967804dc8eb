"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the corpus directory. All stages except
the last preserve the input schema. Every stage returns an empty table for an empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from aquifer.llm.corpus import fit_language_identifier, fit_toxicity, load_corpus_table
from aquifer.llm.decontamination import drop_contaminated
from aquifer.llm.packing import pack_examples
from aquifer.llm.queries import PACKED_END_ID
from aquifer.llm.simhash import drop_near_duplicates
from aquifer.session import build_session
from aquifer.sources.storage import require_empty_dir, new_scratch_dir, write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon fitted on the corpus labels. Null and empty texts are kept."""
    return fit_toxicity(docs, load_corpus_table(spark, sf_dir, "labels")).drop_toxic(
        docs
    )


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches none of the corpus languages."""
    return fit_language_identifier(docs).keep_identified(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Rows with a null ID are dropped."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table. Null and empty texts are kept."""
    return drop_contaminated(docs, load_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents into 1024-token sequences, returning each chunk with its position."""
    return pack_examples(docs, PACKED_END_ID)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    scratch_dir = new_scratch_dir(spark, "corpus")
    docs = load_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack the documents of a corpus folder."
    )
    parser.add_argument(
        "corpus",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder to write the table of pieces into")
    args, spark = parser.parse_args(), build_session()
    require_empty_dir(spark, args.output)
    write_table(run(spark, args.corpus), f"{args.output}/pieces")


if __name__ == "__main__":
    main()
