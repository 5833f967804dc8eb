"""Queries that run each operator with its production settings on a full table in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit

from aquifer.llm.corpus import (
    LANGUAGE_HOLDOUT,
    NGRAM_HOLDOUT,
    TOXICITY_HOLDOUT,
    fit_language_identifier,
    fit_toxicity,
    is_held_out,
    load_corpus_table,
)
from aquifer.llm.decontamination import find_leaks
from aquifer.llm.html_extraction import with_main_text
from aquifer.llm.language_model import KatzModel
from aquifer.llm.packing import pack_examples
from aquifer.llm.simhash import cluster_near_duplicates
from aquifer.llm.token_store import TokenStore
from aquifer.llm.top_k import quantize_vectors, find_top_k_inner_products
from aquifer.llm.toxicity import THRESHOLD
from aquifer.sources.storage import new_scratch_dir

PACKED_END_ID = 0
STORED_END_ID = 2

QUANTIZATION_SCALE = 64
QUERY_SAMPLE_INTERVAL = 20
N_NEIGHBOURS = 20


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest document id in its near-duplicate cluster."""
    return cluster_near_duplicates(load_corpus_table(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each segment's position and token id checksum."""
    segments = pack_examples(load_corpus_table(spark, data_dir), PACKED_END_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, using a lexicon trained on 75% of the labels."""
    docs = load_corpus_table(spark, data_dir)
    scored_df = fit_toxicity(
        docs, load_corpus_table(spark, data_dir, "labels")
    ).with_toxicity(docs)
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored_df.select("doc_id", is_held_out(TOXICITY_HOLDOUT), "score", predicted)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read them back, and return each one's offset and checksum."""
    location = new_scratch_dir(spark, "token-store")
    TokenStore.write(load_corpus_table(spark, data_dir), location, STORED_END_ID)
    stored_df = TokenStore.open(spark, location).read(spark)
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = with_main_text(load_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours of every 20th embedding by quantized inner product, excluding itself."""
    vectors = quantize_vectors(
        load_corpus_table(spark, data_dir, "embeddings"), QUANTIZATION_SCALE
    )
    return find_top_k_inner_products(
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        vectors,
        N_NEIGHBOURS,
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the matched item and its edit distance."""
    return find_leaks(
        load_corpus_table(spark, data_dir),
        load_corpus_table(spark, data_dir, "benchmark"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained on two thirds of the documents."""
    docs = load_corpus_table(spark, data_dir)
    return (
        fit_language_identifier(docs)
        .with_language(docs)
        .select("doc_id", is_held_out(LANGUAGE_HOLDOUT), "lang_pred", "score")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under Katz and unigram models trained on 80% of the documents."""
    docs = load_corpus_table(spark, data_dir)
    model = KatzModel.fit(
        docs.filter(~is_held_out(NGRAM_HOLDOUT)),
        new_scratch_dir(spark, "language-model"),
    )
    train_tokens = (
        lit(model.vocabulary.frequencies.n_tokens).cast("long").alias("train_tokens")
    )
    columns = (
        "doc_id",
        is_held_out(NGRAM_HOLDOUT),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
    return model.score(docs).select(*columns)
