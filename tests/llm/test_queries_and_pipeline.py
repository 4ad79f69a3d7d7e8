"""Test the built-in queries and the pipeline on sample data, synthetic cases and empty tables."""

from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import corpus_pipeline
from platewatch.llm import queries, queries_sql
from platewatch.llm.scratch import saved
from platewatch.llm.training import is_held_out
from platewatch.sources.datasets import get_table_path
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    collect_rows,
    get_sample_dir,
)
from tests.llm.corpora import CONFLICTING_COLUMNS, documents, edited, generate_text

QUERIES = [
    queries.page_languages,
    queries.packing_plan,
    queries.document_licenses,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.quality_verdicts,
    queries.benchmark_contamination,
    queries.deduplicated_texts,
    queries.url_verdicts,
    queries.near_duplicates,
    corpus_pipeline.run,
]
SQL_STATEMENTS = {
    queries.quality_verdicts: queries_sql.QUALITY_COUNTS,
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.url_verdicts: queries_sql.URL_VERDICTS,
    queries.near_duplicates: queries_sql.NEAR_DUPLICATES,
}


def write_tables(data_dir, **tables):
    for name, schema in queries.SCHEMAS.items():
        table = make_arrow_table(tables.get(name, []), StructType.fromDDL(schema))
        pq.write_table(table, get_table_path(data_dir, name))
    return str(data_dir)


@pytest.mark.parametrize("query", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, query):
    connection = duckdb.connect()
    for name in queries.SCHEMAS:
        connection.read_parquet(
            get_table_path(get_sample_dir("sf0.01"), name)
        ).create_view(name)
    expected = connection.sql(SQL_STATEMENTS[query]).to_arrow_table()
    assert expected.num_rows
    result = query(spark, get_sample_dir("sf0.01")).select(*expected.column_names)
    assert_same_rows(result.toArrow(), expected)


@pytest.mark.parametrize(
    "query, label, odds",
    [(queries.toxicity_scores, "toxic", 49), (queries.quality_scores, "quality", 19)],
)
def test_classifies_held_out_documents_of_both_classes(spark, query, label, odds):
    labels = queries.read(spark, get_sample_dir("sf0.1"), "labels")
    held_out = (
        query(spark, get_sample_dir("sf0.1")).filter("held_out").join(labels, "doc_id")
    )
    # Some low-quality sample documents are labelled toxic but no longer contain an insult.
    is_noisy_label = F.expr("toxic = 1 AND quality = 0") & F.lit(label == "toxic")
    outcomes = collect_rows(held_out, is_noisy_label, label, "predicted")
    assert all(outcomes[False, y, y] > odds * outcomes[False, y, 1 - y] for y in (0, 1))
    training_labels = queries.load_training_labels(
        spark, get_sample_dir("sf0.1"), label
    )
    assert training_labels.count() + outcomes.total() == labels.count()


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_quality_verdicts_match_training_and_held_out_labels(spark, size):
    labels = queries.read(spark, get_sample_dir(size), "labels")
    passing = queries.quality_verdicts(spark, get_sample_dir(size)).filter(
        "NOT base_failed"
    )
    labelled = passing.join(labels, "doc_id")
    outcomes = collect_rows(labelled, is_held_out(F.col("doc_id")), "quality", "kept")
    for held_out in (False, True):
        assert all(
            outcomes[held_out, y, y] > 99 * outcomes[held_out, y, 1 - y] for y in (0, 1)
        )


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    original = generate_text("original", 300)
    passage = generate_text("passage", 60)
    item = generate_text("item", 30)
    clean = {doc_id: generate_text(doc_id, 80) for doc_id in range(30)}
    # Synthetic low-quality documents.
    junk = {
        doc_id: generate_text(doc_id, 80).replace(" ", "### ")
        for doc_id in range(30, 50)
    }
    injected = {
        100: original,
        101: edited(original, 1, 2),
        102: f"{generate_text(102, 90)} one {passage}",
        103: f"{passage} two {generate_text(103, 90)}",
        104: passage,
        105: f"{generate_text(105, 90)} {item}",
        None: generate_text("no id", 80),
    }
    empty = {doc_id: "" for doc_id in range(200, 210)} | {210: None}
    rows = [
        (*row, 0) for row in [*(clean | junk | injected | empty).items(), (0, clean[0])]
    ]
    labels = [(doc_id, int(doc_id not in junk), 0) for doc_id in clean | junk | empty]
    data_dir = write_tables(tmp_path, labels=labels, benchmark=[(1, item)])

    docs = input_docs = documents(spark, rows, "doc_id long, text string, n_chars long")
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), dropped in zip(
        filters, [junk, [0, 101], [104], [105]], strict=True
    ):
        before = docs
        docs = saved(stage(spark, docs, data_dir), "stage")
        assert docs.dtypes == input_docs.dtypes
        assert collect_rows(docs, "doc_id") + Counter(zip(dropped)) == collect_rows(
            before, "doc_id"
        )
    changed = collect_rows(docs, "doc_id", "text") - collect_rows(
        input_docs, "doc_id", "text"
    )
    assert list(changed) == [(103, f"two {generate_text(103, 90)}")]
    assert docs.filter("n_chars <> length(text)").isEmpty()
    assert list(collect_rows(docs, *CONFLICTING_COLUMNS)) == [
        tuple(CONFLICTING_COLUMNS)
    ]
    assert collect_rows(pack(spark, docs, data_dir), "doc_id") == collect_rows(
        docs, "doc_id"
    )
