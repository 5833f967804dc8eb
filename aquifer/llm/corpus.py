"""Load the tables in a corpus directory and fit models on them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull

from aquifer.llm.language_id import LanguageIdentifier
from aquifer.llm.toxicity import ToxicityModel
from aquifer.operators.joins import LookupTable
from aquifer.sources.tables import get_table_location

# Schemas by table name. Each table is stored as <name>.parquet.
TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Each model's holdout split as (modulus, remainder): a document is held out if crc32(doc_id) % modulus == remainder.
TOXICITY_HOLDOUT = (4, 2)
LANGUAGE_HOLDOUT = (3, 1)
NGRAM_HOLDOUT = (5, 1)


def load_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table from a corpus directory using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_location(data_dir, name)
    )


def is_held_out(holdout: tuple[int, int]) -> Column:
    """Return a boolean ``held_out`` column that marks the documents excluded from training."""
    modulus, remainder = holdout
    return expr(f"crc32(binary(string(doc_id))) % {modulus} = {remainder} AS held_out")


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the toxicity model on labelled documents outside the holdout. Conflicting labels resolve to toxic."""
    train_labels = labels.filter(~is_held_out(TOXICITY_HOLDOUT) & isnotnull("toxic"))
    label_lookup = LookupTable.build(
        train_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    return ToxicityModel.fit(
        docs.select("doc_id", "text").join(label_lookup.join_side, "doc_id")
    )


def fit_language_identifier(docs: DataFrame) -> LanguageIdentifier:
    """Fit the language identifier on documents outside the holdout, using ``lang`` as the label."""
    return LanguageIdentifier.fit(docs.filter(~is_held_out(LANGUAGE_HOLDOUT)))
