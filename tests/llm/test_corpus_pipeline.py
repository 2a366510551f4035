"""Tests for the four-stage pipeline that turns documents into packed sequences."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from millrace.storage.scratch import materialize
from tests.llm.support import EDGE_CASE_TEXTS, load_column_by_id, apply_random_edits


def write_corpus(
    output_dir, corpus_dir: str, documents: list[dict], labels: list[dict]
) -> str:
    for name, rows in ("documents", documents), ("labels", labels):
        schema = pq.read_schema(f"{corpus_dir}/{name}.parquet")
        for conflicting_column in ("score", "id", "length"):
            schema = schema.append(pa.field(conflicting_column, pa.string()))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def test_each_stage_processes_previous_stage_output(spark, corpus_dir, tmp_path):
    documents, labels = (
        pq.read_table(f"{corpus_dir}/{name}.parquet").to_pylist()
        for name in ("documents", "labels")
    )
    quality_labels = load_column_by_id(corpus_dir, "labels", "quality")
    high_quality_ids = {doc_id for doc_id, label in quality_labels.items() if label}
    original = next(
        row
        for row in documents
        if row["doc_id"] in high_quality_ids and row["n_chars"] > 3000
    )
    injected_docs = [
        original,
        original | {"doc_id": 5000},
        original
        | {
            "doc_id": 5001,
            "text": apply_random_edits(random.Random(0), original["text"], 3),
        },
        original | {"doc_id": None, "lang": None},
    ]
    injected_docs += [
        {"doc_id": 6000 + n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    data_dir = write_corpus(
        tmp_path, corpus_dir, documents + injected_docs, labels + [{}, labels[0]]
    )

    docs_df, ids_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, data_dir))
        ids_by_stage[name] = [row.doc_id for row in docs_df.select("doc_id").collect()]

    assert len(high_quality_ids - set(ids_by_stage["quality"])) <= 2
    assert (
        len((quality_labels.keys() - high_quality_ids) & set(ids_by_stage["quality"]))
        <= 2
    )
    assert not {6000, 6001, 6002, 6003} & set(ids_by_stage["quality"])
    assert (
        set(ids_by_stage["quality"]) & high_quality_ids
        <= set(ids_by_stage["language"])
        <= set(ids_by_stage["quality"])
    )
    assert {5000, 5001} <= set(ids_by_stage["language"]) - set(
        ids_by_stage["near_duplicates"]
    )
    assert ids_by_stage["near_duplicates"].count(original["doc_id"]) == 1
    assert set(ids_by_stage["packing"]) == set(ids_by_stage["near_duplicates"])


def test_language_stage_drops_documents_in_unknown_languages(spark, table):
    rows = [(1, "The cat sat on the mat.", "en"), (2, "That cat is the one.", None)]
    rows += [(3, "Кошка сидела на коврике.", None), (4, "12 34", "en"), (5, None, "en")]
    docs_df = table("doc_id bigint, text string, lang string", *rows)
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, "")
    assert [row.doc_id for row in filtered_df.collect()] == [1, 2]


def test_handles_empty_tables(spark, corpus_dir, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, corpus_dir, [], []))
    assert packed_df.collect() == [] and "sequence_id" in packed_df.columns
