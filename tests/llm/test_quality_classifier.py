from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
    with_extra_columns,
)
from tillhouse.llm.arrays import TextBatch
from tillhouse.llm.quality_classifier import (
    fit_quality_model,
    score_quality,
    extract_text_features,
)
from tillhouse.llm.queries import quality_scores

HIGH_QUALITY_TEXTS = [generate_prose(40 + 7 * seed, seed) for seed in range(30)]
LOW_QUALITY_TEXTS = [
    generate_prose(50, seed).upper().replace(" ", "!! ") for seed in range(6)
] + ["spam " * size for size in range(50, 56)]


def make_labels_df(spark, qualities):
    return spark.createDataFrame(list(enumerate(qualities)), "doc_id long, quality int")


def test_held_out_documents_are_classified_correctly(spark, medium_dir):
    scores_df = quality_scores(spark, medium_dir).join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id"
    )
    acceptance_rates = dict(
        scores_df.filter("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert acceptance_rates[1] >= 0.97 and acceptance_rates[0] <= 0.1


def test_log_densities_match_gaussians_with_covariance_shrinkage(spark):
    model = fit_quality_model(
        documents(spark, HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS),
        make_labels_df(spark, [1] * 30 + [0] * 12),
        0.5,
        0.2,
    )
    features = extract_text_features(
        TextBatch.of(pa.array(HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS))
    )
    pooled_covariance = (
        30 * np.cov(features[:30].T, bias=True)
        + 12 * np.cov(features[30:].T, bias=True)
    ) / 42
    for gaussian, class_features in (
        (model.good, features[:30]),
        (model.poor, features[30:]),
    ):
        covariance = 0.4 * (
            np.cov(class_features.T, bias=True) + pooled_covariance
        ) + np.diag(0.2 * np.diag(pooled_covariance) + 1e-6)
        squared_distances = [
            deviation @ np.linalg.solve(covariance, deviation)
            for deviation in features - class_features.mean(axis=0)
        ]
        expected = (
            np.log(len(class_features) / 42)
            - (np.linalg.slogdet(covariance)[1] + np.array(squared_distances)) / 2
        )
        np.testing.assert_allclose(gaussian.log_density(features), expected, rtol=1e-6)


def test_features_do_not_depend_on_other_texts_in_batch():
    texts = [*EDGE_CASE_TEXTS, "same", "same", *HIGH_QUALITY_TEXTS[:2]]
    unbatched_features = [
        extract_text_features(TextBatch.of(pa.array([text], pa.string())))[0]
        for text in texts
    ]
    np.testing.assert_array_equal(
        extract_text_features(TextBatch.of(pa.array(texts))), unbatched_features
    )


def test_scoring_handles_edge_case_rows_and_preserves_columns(spark):
    model = fit_quality_model(
        documents(spark, HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS),
        make_labels_df(spark, [1] * 30 + [0] * 11 + [None]),
    )
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(200_000, 1),
        HIGH_QUALITY_TEXTS[0],
        HIGH_QUALITY_TEXTS[0],
    ]
    rows = collect_by_doc_id(
        score_quality(
            with_extra_columns(
                documents(spark, texts, [*range(12), None]), "score", "point"
            ),
            model,
        )
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in rows.values()
    )
    assert (
        rows[0]["score"] == rows[1]["score"]
        and rows[11]["predicted"] == rows[None]["predicted"] == 1
    )
    assert rows[0]["point"] == rows[0]["odd.name"] == "extra"
    assert score_quality(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(("qualities", "score"), [([], 1), ([1, 1], 1), ([0, None], 0)])
def test_missing_class_gives_constant_score(spark, qualities, score):
    docs = documents(spark, HIGH_QUALITY_TEXTS[:3])
    model = fit_quality_model(docs, make_labels_df(spark, qualities))
    assert {row.score for row in score_quality(docs, model).collect()} == {score}
