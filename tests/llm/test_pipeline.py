"""Tests that each corpus pipeline stage drops exactly the injected documents that target it."""

import random
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from aquifer.llm import queries
from aquifer.llm.corpus import load_corpus_table
from aquifer.sources.storage import list_names, get_shared_dir
from aquifer.sources.tables import get_table_location
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, simulate_executor_loss


@pytest.fixture(scope="module")
def planted_dir(data_dir, tmp_path_factory) -> str:
    """Copy the provided corpus and inject synthetic documents, with negative IDs, for each stage to filter out."""
    output_dir = tmp_path_factory.mktemp("planted")
    rng = random.Random(0)
    for name in ("labels", "benchmark"):
        shutil.copyfile(
            get_table_location(data_dir, name), get_table_location(output_dir, name)
        )
    docs = pq.read_table(get_table_location(data_dir, "documents"))
    benchmark_item = pq.read_table(get_table_location(data_dir, "benchmark"))["text"][
        0
    ].as_py()

    def generate_clean_text() -> str:
        return " ".join(
            rng.choices(
                "the of and to in is that for it with as was on by".split(), k=3000
            )
        )

    original = generate_clean_text()
    texts = {
        -1: f"{generate_clean_text()[:200]} you 1d10t, you stupid m0ron",
        -2: "12345 !!!",
        -3: None,
        -4: original + " end",
        -5: original.upper(),
        -6: original,
        -7: f"{generate_clean_text()} {benchmark_item} {generate_clean_text()}",
        -8: generate_clean_text(),
    }
    injected_docs = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in texts.items()],
        docs.schema,
    )
    pq.write_table(
        pa.concat_tables([docs, injected_docs, injected_docs[-1:]]),
        get_table_location(output_dir, "documents"),
    )
    return str(output_dir)


def test_each_stage_drops_expected_documents(spark, planted_dir):
    existing_names = set(list_names(spark, get_shared_dir(spark)))
    packed_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, planted_dir).select("doc_id").collect()
    }
    (run_dir,) = (
        name
        for name in set(list_names(spark, get_shared_dir(spark))) - existing_names
        if name.startswith("corpus")
    )
    docs = load_corpus_table(spark, planted_dir)
    ids_before = [row.doc_id for row in docs.select("doc_id").collect()]
    for (name, _), expected_dropped_ids in zip(
        corpus_pipeline.STAGES, [{-1}, {-2, -3}, {-4, -5}, {-7}]
    ):
        output_df = spark.read.parquet(f"{get_shared_dir(spark)}/{run_dir}/{name}")
        ids_after = [row.doc_id for row in output_df.select("doc_id").collect()]
        assert (
            output_df.schema == docs.schema
            and set(ids_after) <= set(ids_before)
            and len(ids_after) > 0.85 * len(ids_before)
        )
        assert {
            doc_id for doc_id in set(ids_before) - set(ids_after) if doc_id < 0
        } == expected_dropped_ids
        ids_before = ids_after
    assert sorted(packed_ids) == sorted(ids_before)


@pytest.mark.parametrize("condition", ["false", "doc_id < 30"])
def test_stages_handle_empty_input_and_preserve_extra_columns(
    spark, planted_dir, condition
):
    docs = with_conflicting_columns(
        load_corpus_table(spark, planted_dir).filter(condition),
        "score",
        "toxic",
        "leaks",
    )
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        output_df = stage(spark, docs, planted_dir)
        assert output_df.columns == docs.columns and set(output_df.collect()) <= set(
            docs.collect()
        )
    assert pack_stage(spark, docs, planted_dir).isEmpty() == docs.isEmpty()


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_pieces,
        queries.stored_token_ids,
        queries.nearest_embeddings,
        queries.language_model_scores,
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, tiny_dir, query):
    result_df = query(spark, tiny_dir)
    expected = result_df.collect()
    simulate_executor_loss(spark)
    assert_same_rows(result_df, expected)
