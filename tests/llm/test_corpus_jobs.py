"""Test the predefined corpus queries and the pipeline on the sample corpus and edge cases."""

import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starmart.definitions import get_sql_definition
from starmart.llm import production, queries
from starmart.llm.sentence_pieces import decode_pieces
from starmart.storage.scratch import stage
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import rows

SCORES_SCHEMA = "doc_id:bigint,held_out:boolean,score:double,predicted:int"
LEADING_COLUMNS = {
    queries.language_model_scores: (
        "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
        "base_score:double,score:double"
    ),
    queries.token_counts: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    queries.quality_verdicts: (
        "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
        "n_repeat_words:bigint,base_failed:boolean,kept:boolean"
    ),
    queries.simhash_groups: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.toxicity_scores: SCORES_SCHEMA,
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.sentence_pieces: "doc_id:bigint,piece_ids:array<int>,round_trip:boolean",
    queries.quality_scores: SCORES_SCHEMA,
    queries.repeated_passages: (
        "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string"
    ),
}


@pytest.fixture(scope="module")
def result_of(spark, sample_dir):
    cache = {}

    def get_result(query):
        if query not in cache:
            cache[query] = stage(query(spark, sample_dir), "result")
        return cache[query]

    return get_result


@pytest.mark.parametrize("query", LEADING_COLUMNS, ids=lambda query: query.__name__)
def test_returns_one_row_per_document_with_expected_schema(
    result_of, sample_dir, query
):
    doc_ids = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id"])
    assert (
        result_of(query)
        .schema.simpleString()
        .startswith(f"struct<{LEADING_COLUMNS[query]}")
    )
    assert rows(result_of(query).select("doc_id")) == rows(doc_ids)


def test_nearest_vectors_match_sql_definition(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(get_sql_definition("nearest_vectors")).fetchall()
    assert rows(queries.nearest_vectors(spark, sample_dir)) == rows(expected)


def test_language_model_beats_unigram_baseline_on_held_out_documents(result_of):
    held_out_pdf = result_of(queries.language_model_scores).where("held_out").toPandas()
    assert {zlib.crc32(str(doc_id).encode()) % 5 for doc_id in held_out_pdf.doc_id} == {
        1
    }
    assert held_out_pdf.score.sum() > 0.95 * held_out_pdf.base_score.sum()


@pytest.mark.parametrize(
    "query, label",
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_classifiers_are_accurate_on_held_out_labels(
    spark, result_of, sample_dir, query, label
):
    labels_df = production.read_table(spark, sample_dir, "labels")
    held_out_df = result_of(query).where("held_out").join(labels_df, "doc_id")
    assert held_out_df.join(
        production.read_training_labels(spark, sample_dir, label), "doc_id"
    ).isEmpty()
    assert (
        held_out_df.where(f"predicted = {label}").count() >= 0.95 * held_out_df.count()
    )


def write_corpus(spark, corpus_dir, given_rows, toxic_ids=()) -> str:
    documents(spark, given_rows).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(row[0], int(row[0] in toxic_ids)) for row in given_rows]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    footer = generate_text(800, 60)
    # The insult is synthetic test data.
    toxic = {
        100 + n: f"{generate_text(100 + n, 50)} you dimwit, dimwit" for n in range(12)
    }
    near_duplicates = {
        200: generate_text(200, 3_000),
        201: generate_text(200, 3_000).replace("the", "THE"),
    }
    with_footer = {300 + n: f"{generate_text(300 + n, 70)}\n{footer}" for n in range(3)}
    clean = {400 + n: generate_text(400 + n, 90) for n in range(60)}
    texts_by_id = toxic | near_duplicates | with_footer | clean
    given_rows = [
        *EDGE_CASE_ROWS,
        *(
            (doc_id, text, "en", f"s{doc_id % 3}")
            for doc_id, text in texts_by_id.items()
        ),
    ]
    corpus_dir = write_corpus(spark, tmp_path, given_rows, toxic)

    stage_dfs = [production.read_table(spark, corpus_dir)]
    for name, transform in corpus_pipeline.STAGES:
        stage_dfs.append(stage(transform(spark, stage_dfs[-1], corpus_dir), name))
    *document_dfs, encoded_df = stage_dfs
    assert all(df.dtypes == document_dfs[0].dtypes for df in document_dfs)
    raw, non_toxic, deduplicated, trimmed, mixed = (
        Counter(rows(df.select("doc_id", "text"))) for df in document_dfs
    )

    assert raw - non_toxic == Counter(toxic.items())
    assert set(deduplicated.values()) == {1}
    assert {doc_id for doc_id, _ in non_toxic - deduplicated} == {
        1,
        2,
        10,
        50,
        201,
        None,
    }
    assert set(clean.items()) <= set(trimmed)
    assert [
        footer[:60] in text for doc_id, text in trimmed if doc_id in with_footer
    ] == [False] * 3
    assert max(mixed.values()) == 2 and len(set(mixed) - set(trimmed)) <= 4
    model_file = production.get_tokenizer_path(production.SENTENCE_PIECE_FILE)
    assert Counter(rows(decode_pieces(encoded_df, model_file))) == mixed


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
