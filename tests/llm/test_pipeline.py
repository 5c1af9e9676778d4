"""Tests for the full pipeline, and for each query and stage on edge-case and empty tables. The email is synthetic."""

import inspect

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_random_words, generate_text
from tillbook.llm import queries
from tillbook.llm.documents import load_documents
from tillbook.llm.tokenizing import read_tokenizer

QUERIES = [
    query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
]
CLASHING_NAMES = (
    "id version record row node group size start block cell shard slot spans items ids kept redacted quality score"
    " held_out n_words n_tokens n_hit signature a.b"
).split()
QUESTION = generate_text(100, 25)


def write_input_tables(spark, folder, rows, extra_columns=()):
    docs = spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, n_chars bigint"
    )
    tables = {
        "documents": docs.select(
            "*", *(F.lit("other").alias(name) for name in extra_columns)
        ),
        "labels": docs.select(
            "doc_id", (~F.col("text").contains("$$$")).cast("int").alias("quality")
        ),
        "benchmark": spark.createDataFrame(
            [(1, QUESTION), (None, None)][: len(rows)], "item_id bigint, text string"
        ),
    }
    for name, table in tables.items():
        table.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module", params=["odd", "empty"])
def awkward_dir(request, spark, tmp_path_factory):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, generate_text(1, 40_000)])
    ]
    rows += [(-5, generate_text(2, 90), "en", "web", 1)] * 2 + [
        (-5, QUESTION, "", "", 0),
        (None, generate_text(3, 90), None, "web", 0),
    ]
    rows += [(None,) * 5]
    return write_input_tables(
        spark,
        tmp_path_factory.mktemp("tables"),
        rows * (request.param == "odd"),
        CLASHING_NAMES,
    )


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_returns_result_for_every_input_row(spark, awkward_dir, query):
    result = query(spark, awkward_dir)
    assert len(set(result.columns)) == len(result.columns)
    rows = [
        row
        for row in result.collect()
        if query is not queries.packed_pieces or row.start == 0
    ]
    expected = load_documents(spark, awkward_dir).select("doc_id").collect()
    assert sorted(str(row.doc_id) for row in rows) == sorted(
        str(row.doc_id) for row in expected
    )
    assert not [row for row in rows if "other" in tuple(row)]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_preserves_input_columns(spark, awkward_dir, name, stage):
    docs = load_documents(spark, awkward_dir)
    result = stage(spark, docs, awkward_dir)
    rows = result.collect()
    assert result.dtypes == docs.dtypes and bool(rows) != docs.isEmpty()
    assert all(row[column] == "other" for row in rows for column in CLASHING_NAMES)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean = [generate_text(seed, 150) for seed in range(20)]
    low_quality = [
        generate_text(seed, 150).replace(" ", "$$$ ") for seed in range(20, 30)
    ]
    rejected = [
        None,
        "too short",
        clean[3],
        replace_random_words(clean[4], 1, 1),
        f"{generate_text(40, 100)} {QUESTION}",
        *low_quality,
    ]
    texts = [*clean, f"{generate_text(41, 150)} ann@example.com", *rejected]
    folder = write_input_tables(
        spark,
        tmp_path,
        [(n, text, "en", f"source{n % 3}", 0) for n, text in enumerate(texts)],
    )

    tokens_by_doc = {}
    tokenizer = Tokenizer.from_str(read_tokenizer())
    for piece in corpus_pipeline.run(spark, folder).orderBy("start").collect():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4")
        )
    decoded = {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()
    }
    assert decoded == dict(enumerate([*clean, f"{generate_text(41, 150)} [EMAIL]"]))


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, folder, monkeypatch
):
    data_dir = write_input_tables(
        spark, tmp_path, [(doc_id, "text", "en", "web", 4) for doc_id in range(5)]
    )
    calls = []

    def drop_first(_spark, docs, _data_dir):
        calls.append("first")
        return docs.filter("doc_id > 0")

    def fail_once(_spark, docs, _data_dir):
        calls.append("second")
        return docs.filter(
            "doc_id < 4"
            if calls.count("second") > 1
            else "assert_true(doc_id < 4) IS NULL"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", drop_first), ("second", fail_once)]
    )
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.run_resumable(spark, data_dir, folder)
    results = corpus_pipeline.run_resumable(spark, data_dir, folder)
    assert calls == ["first", "second", "second"]
    assert {name: df.count() for name, df in results.items()} == {
        "first": 4,
        "second": 3,
    }
