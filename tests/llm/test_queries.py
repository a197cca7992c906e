"""Tests for the built-in text queries and the corpus pipeline on sample and empty tables."""

import random
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from candlemill.llm import queries, sql
from candlemill.llm.class_model import fit_class_model, score_texts
from candlemill.llm.corpus import settle
from candlemill.llm.decontamination import decontaminate
from candlemill.llm.licenses import scan_licenses
from candlemill.llm.lines import remove_duplicate_lines
from candlemill.llm.quality import fit_quality_model, score_quality
from candlemill.llm.substrings import remove_repeated_passages
from candlemill.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.texts import corpus, make_edge_case_rows, generate_text

TABLES = ("documents", "labels", "benchmark", "embeddings")
QUERIES = [
    queries.class_model_scores,
    queries.repeated_passages,
    queries.embedding_neighbours,
    queries.deduplicated_lines,
    queries.benchmark_overlaps,
    queries.packed_pieces,
    queries.toxicity_scores,
    queries.near_duplicates,
    queries.license_findings,
    queries.quality_scores,
    corpus_pipeline.run,
]
INTERNAL_COLUMN_NAMES = [
    "row",
    "batch",
    "document",
    "key",
    "words",
    "rare",
    "numbers",
    "a.b",
    "c`d",
]
OUTPUT_COLUMN_NAMES = [
    "N_Words",
    "n_removed",
    "score",
    "matches",
    "toxicity",
    "quality",
    "n_hit",
]


def with_extra_columns(df):
    extra_columns = (
        F.lit(name).alias(name) for name in INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES
    )
    return df.select("*", *extra_columns)


def run_concurrently(jobs):
    """Collect job results concurrently, since each small job alone would leave most cores idle."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        return list(pool.map(lambda job: job().toArrow(), jobs))


@pytest.fixture(scope="module")
def ask(sample_folder):
    """Return a function that runs SQL on the sample tables and an optional ``result`` table."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.register(name, pq.read_table(f"{sample_folder}/{name}.parquet"))

    def run_query(statement, result_df=None):
        if result_df is not None:
            connection.register("result", result_df.toArrow())
        return connection.sql(statement)

    return run_query


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(queries.repeated_passages, sql.REPEATED_PASSAGES, id="passages"),
        pytest.param(queries.benchmark_overlaps, sql.BENCHMARK_OVERLAPS, id="overlaps"),
        pytest.param(queries.near_duplicates, sql.NEAR_DUPLICATES, id="duplicates"),
    ],
)
def test_query_matches_reference_sql(spark, sample_folder, ask, query, statement):
    actual = query(spark, sample_folder).toArrow()
    expected = pa.table(ask(statement))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_accuracy_exceeds_threshold(spark, sample_folder, ask, query, label):
    held_out_sql = "result JOIN labels USING (doc_id) WHERE held_out"
    accuracy_sql = f"SELECT avg((predicted = {label})::INT) FROM {held_out_sql}"
    assert ask(accuracy_sql, query(spark, sample_folder)).fetchall()[0][0] > 0.93


def test_neighbour_recall_is_at_least_90_percent(spark, sample_folder, ask):
    ids, vectors = map(
        np.array, zip(*ask("SELECT vec_id, embedding FROM embeddings").fetchall())
    )
    scores = np.where(ids[:, None] == ids, -np.inf, vectors @ vectors.T)
    top_k = zip(ids, ids[np.argsort(-scores)[:, :20]])
    expected = {
        (query_id, vec_id)
        for query_id, neighbour_ids in top_k
        if query_id % 20 == 0
        for vec_id in neighbour_ids
    }
    result_df = queries.embedding_neighbours(spark, sample_folder)
    actual = result_df.select("query_id", "vec_id").collect()
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_empty_tables_return_no_rows(spark, sample_folder, tmp_path):
    for name in TABLES:
        empty_table = pq.read_schema(f"{sample_folder}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    results = run_concurrently(
        lambda query=query: query(spark, str(tmp_path)) for query in QUERIES
    )
    assert [result.num_rows for result in results] == [0] * len(QUERIES)


def test_preserves_extra_columns_unless_they_collide_with_output_columns(spark):
    base_df = corpus(spark, [(1, "one two"), (2, None)])
    documents_df = with_extra_columns(base_df)
    labels_df = make_df(spark, [(1, 1), (2, 0)], "doc_id long, label int")
    benchmark_df = with_extra_columns(
        make_df(spark, [(1, "two")], "item_id long, text string")
    )
    overwritten_by_job = {
        lambda: score_texts(documents_df, fit_class_model(documents_df, sweeps=0)): {
            "score"
        },
        lambda: remove_duplicate_lines(documents_df): {"n_removed"},
        lambda: remove_repeated_passages(documents_df): {"N_Words", "n_removed"},
        lambda: decontaminate(documents_df, benchmark_df): {"N_Words", "n_hit"},
        lambda: scan_licenses(documents_df): {"N_Words", "matches"},
        lambda: score_toxicity(
            documents_df, fit_toxicity_model(documents_df, labels_df)
        ): {"toxicity"},
        lambda: score_quality(
            documents_df, fit_quality_model(documents_df, labels_df)
        ): {"quality"},
    }
    for result, overwritten in zip(
        run_concurrently(overwritten_by_job), overwritten_by_job.values()
    ):
        preserved = {
            name for name, values in result.to_pydict().items() if values == [name] * 2
        }
        assert preserved == {*INTERNAL_COLUMN_NAMES, *OUTPUT_COLUMN_NAMES} - overwritten
        assert len({name.lower() for name in result.column_names}) == result.num_columns


def test_each_pipeline_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = [
        f"{generate_text(rng, 60)}\n{generate_text(rng, 60)}" for _ in range(150)
    ]
    # The insult is synthetic.
    toxic_texts = [f"{generate_text(rng, 40)} squawkwit squawkwit" for _ in range(40)]
    benchmark_text = generate_text(rng, 20)
    footer = generate_text(rng, 12)
    injected_docs = {
        200: clean_texts[0],
        201: f"{generate_text(rng, 50)}\n{footer}",
        202: f"{generate_text(rng, 50)}\n{footer}!",
        203: clean_texts[1].replace("\n", " and also "),
        204: f"{generate_text(rng, 50)} ({benchmark_text})",
    }
    rows = [
        *enumerate(clean_texts + toxic_texts),
        *injected_docs.items(),
        *make_edge_case_rows(),
    ]
    labels = [{"doc_id": n, "toxic": int(n >= 150)} for n in range(185)]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )

    documents_df = with_extra_columns(
        corpus(spark, rows).withColumn("n_chars", F.length("text"))
    )
    expected_dtypes, expected_ids = documents_df.dtypes, [doc_id for doc_id, _ in rows]
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [range(150, 190), [200], [203], [204]]
    ):
        documents_df = settle(stage(spark, documents_df, str(tmp_path)))
        expected_ids = [doc_id for doc_id in expected_ids if doc_id not in removed_ids]
        assert documents_df.dtypes == expected_dtypes
        assert_same_rows(documents_df.select("doc_id"), zip(expected_ids))
    expected_text = injected_docs[202].split("\n")[0]
    assert documents_df.filter("doc_id = 202").first()[1:3] == (
        expected_text,
        len(expected_text),
    )
    packed_df = corpus_pipeline.pack_sequences(spark, documents_df, str(tmp_path))
    assert_same_rows(packed_df.filter("piece = 0").select("doc_id"), zip(expected_ids))
