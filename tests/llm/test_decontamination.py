from __future__ import annotations

from collections import Counter

from pyspark.sql.functions import spark_partition_id

from tests.builders import configured
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
    with_extra_columns,
)
from tillhouse.llm.decontamination import find_contamination

# The benchmark items are synthetic.
QUESTION = "How many ripe pears does Zoë carry home if she eats three"
ANSWER = "Exactly forty-two pears"


def make_benchmark_df(spark, *items):
    return spark.createDataFrame(items, "item_id long, text string")


def test_question_and_answer_spans_use_original_text_offsets(spark):
    leaked_question = "HOW many -- ripe pears\ndoes Zoë carry home, if she eats"
    text = f"😀 Préface: {leaked_question} two? «…» exactly   Forty two pears."
    benchmark_df = spark.createDataFrame(
        [(7, QUESTION, ANSWER), (8, None, "pear")], ["item_id", "question", "answer"]
    )
    (row,) = find_contamination(
        documents(spark, [text]), benchmark_df, ["question", "answer"]
    ).collect()
    assert [text[span.start : span.stop] for span in row.spans] == [
        leaked_question,
        "exactly   Forty two pears",
    ]
    assert (row.n_hit, row.item_ids) == (15, ["7"])


def test_match_requires_full_ngram_within_one_document(spark):
    words = QUESTION.split()
    texts = [
        " ".join(words[:9]),
        " ".join(words[9:]),
        "s".join([" ".join(words[:10]), ""]),
    ]
    result_df = find_contamination(
        documents(spark, texts).coalesce(1), make_benchmark_df(spark, (1, QUESTION))
    )
    assert {row.n_hit for row in result_df.collect()} == {0}


def test_result_is_unchanged_when_benchmark_exceeds_automaton_limit(spark):
    words = generate_prose(200, 1).split()
    benchmark_df = make_benchmark_df(
        spark, *((i, " ".join(words[i : i + 14])) for i in range(0, 120, 9))
    )
    docs = documents(spark, [" ".join(words), " ".join(words[50:]), *EDGE_CASE_TEXTS])
    expected = collect_by_doc_id(find_contamination(docs, benchmark_df))
    assert (
        expected[0]["n_hit"] == 131
        and collect_by_doc_id(
            find_contamination(docs, benchmark_df, automaton_bytes=500)
        )
        == expected
    )


def test_large_benchmark_avoids_rewriting_input_and_skew_from_duplicates(
    spark, tmp_path
):
    benchmark_df = make_benchmark_df(
        spark, *((i, generate_prose(12, i)) for i in range(8))
    )
    contaminated_text = " ".join(generate_prose(12, i) for i in range(8))
    docs = with_extra_columns(
        documents(spark, [*[contaminated_text] * 400, *EDGE_CASE_TEXTS]),
        "digest",
        "document",
        "spans",
        "_salt",
    )
    docs.write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    shuffle_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, shuffle_join_settings):
        result_df = find_contamination(docs, benchmark_df, automaton_bytes=300)
        rows = collect_by_doc_id(result_df.withColumn("task", spark_partition_id()))
    assert set(docs.inputFiles()) <= set(result_df.inputFiles())
    assert (
        max(Counter(row.pop("task") for row in rows.values()).values()) < len(rows) / 3
    )
    assert len(rows[0]["item_ids"]) == 8 and rows == collect_by_doc_id(
        find_contamination(docs, benchmark_df)
    )


def test_handles_empty_input_duplicate_rows_and_column_name_collisions(spark):
    docs = with_extra_columns(
        documents(spark, [QUESTION] * 3, [1, 1, None]), "n_hit", "item_id"
    )
    rows = find_contamination(
        docs, with_extra_columns(make_benchmark_df(spark, (1, QUESTION)), "doc_id")
    ).collect()
    assert [(row.n_hit, row.item_id, row["odd.name"]) for row in rows] == [
        (12, "extra", "extra")
    ] * 3
    assert [
        (row.n_words, row.n_hit)
        for row in find_contamination(docs, make_benchmark_df(spark)).collect()
    ] == [(12, 0)] * 3
    assert (
        find_contamination(
            documents(spark, []), make_benchmark_df(spark, (1, QUESTION))
        ).count()
        == 0
    )
