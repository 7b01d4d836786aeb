from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_words,
    load_reference_tokenizer,
    generate_prose,
    with_extra_columns,
)
from tillhouse.llm.tasks import materialize_step


def test_each_stage_removes_its_target_defect_and_preserves_clean_documents(
    spark, medium_dir
):
    def make_sentences(num_words: int, seed: int) -> str:
        return ". ".join(
            map(str.capitalize, generate_prose(num_words, seed).split(". "))
        )

    benchmark_text = pq.read_table(f"{medium_dir}/benchmark.parquet")["text"][0].as_py()
    passage = make_sentences(51, 9)
    texts = {
        "clean": make_sentences(200, 1),
        "junk": "BUY!! NOW!! " * 80,
        "original": make_sentences(200, 2),
        "copy": make_sentences(200, 2),
        "near copy": replace_words(make_sentences(200, 2), 50, 100),
        "quoting": f"{make_sentences(150, 3)}\n{passage}",
        "also quoting": f"{passage} {make_sentences(150, 4)}",
        "leaking": f"{make_sentences(150, 5)} {benchmark_text}",
    }
    docs, case_names, dropped_by_stage = (
        documents(spark, texts.values()).withColumn("n_chars", length("text")),
        list(texts),
        [],
    )
    for _, apply in corpus_pipeline.STAGES:
        input_rows, docs = collect_by_doc_id(docs), materialize_step(
            apply(spark, docs, medium_dir)
        )
        dropped_by_stage.append(
            {
                case_names[doc_id]
                for doc_id in input_rows.keys() - collect_by_doc_id(docs).keys()
            }
        )
    assert dropped_by_stage == [
        {"junk"},
        {"copy", "near copy"},
        set(),
        {"leaking"},
        set(),
    ]
    rows = docs.orderBy("doc_id").collect()
    expected_texts = [
        texts["clean"],
        texts["original"],
        f"{make_sentences(150, 3)}\n",
        f" {make_sentences(150, 4)}",
    ]
    assert [row.text for row in rows] == expected_texts and all(
        row.round_trips for row in rows
    )
    assert [row.n_chars for row in rows] == [len(row.text) for row in rows]


def test_run_returns_token_ids_for_most_documents(spark, small_dir):
    rows = corpus_pipeline.run(spark, small_dir).collect()
    tokenizer = load_reference_tokenizer()
    assert (
        0.6
        < len(rows) / pq.read_metadata(f"{small_dir}/documents.parquet").num_rows
        < 0.95
    )
    assert all(
        row.ids == tokenizer.encode(row.text).ids and row.n_tokens == len(row.ids)
        for row in rows
    )


@pytest.mark.parametrize("apply", [apply for _, apply in corpus_pipeline.STAGES])
def test_stages_handle_edge_case_rows_column_name_collisions_and_empty_input(
    spark, odd_corpus, apply
):
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_prose(80, 1)],
        [*range(10), *range(9), None, 99],
    )
    docs = with_extra_columns(
        docs, "score", "predicted", "kept", "spans", "n_hit", "document"
    )
    result_df = apply(spark, docs, odd_corpus)
    assert result_df.columns[: len(docs.columns)] == docs.columns
    assert {
        value for row in result_df.collect() for value in row[2 : len(docs.columns)]
    } == {"extra"}
    assert apply(spark, docs.filter("false"), odd_corpus).count() == 0


@pytest.mark.parametrize(
    "apply",
    [corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeated_passages],
)
def test_task_retries_do_not_cause_false_duplicates(spark, odd_corpus, apply):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("simulated loss of an executor")

    docs = documents(spark, [generate_prose(100, seed) for seed in range(4)]).coalesce(
        2
    )
    assert collect_by_doc_id(
        apply(spark, docs.mapInArrow(fail_first_attempt, docs.schema), odd_corpus)
    ) == collect_by_doc_id(docs)
