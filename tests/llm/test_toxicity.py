import random

import numpy as np
import pytest

from atalaya.llm.feature_table import FeatureTable, SparseRows
from atalaya.llm.ordinal import fit_ordinal
from atalaya.llm.tables import read_corpus_table
from atalaya.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from atalaya.session import create_small_df
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose

# Synthetic toxic word stems by grade; each gets a random suffix.
TOXIC_STEMS_BY_GRADE = {
    0: [],
    1: ["blorg"],
    2: ["blorg", "zxuv"],
    3: ["blorg", "zxuv", "gwych"],
}


def make_graded_text(seed: int, grade: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        [
            prose(seed, 40),
            *(
                f"{stem}{''.join(rng.choices('aeiou', k=4))}!"
                for stem in TOXIC_STEMS_BY_GRADE[grade]
            ),
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark,
        [(i, make_graded_text(i, i % 4)) for i in range(600)]
        + [(600, None), (None, "no id")],
    )
    edge_case_labels = [(600, 0), (1, 0), (2, None), (3, -1), (None, 3), (9999, 3)]
    labels_df = create_small_df(
        spark,
        [(i, i % 4) for i in range(600)] + edge_case_labels,
        "doc_id bigint, grade int",
    )
    return ToxicityModel.fit(docs_df, labels_df, "grade", max_labelled=500)


def test_fit_ordinal_recovers_true_weights_and_thresholds(spark):
    def featurise(batches):
        for row_ids in (batch["id"].to_numpy() for batch in batches):
            rows = features[row_ids]
            yield row_ids, SparseRows(
                rows.sum(axis=1), rows.nonzero()[1], np.ones(rows.sum())
            )

    rng = np.random.default_rng(0)
    features = rng.random((20_000, 60)) < 0.2
    grades = np.searchsorted(
        [0.5, 2.0, 3.0],
        features[:, :3] @ [1.0, 2.0, 3.0] + rng.logistic(size=len(features)),
    )
    fitted_model, _ = fit_ordinal(
        FeatureTable.of(spark.range(len(features)), featurise, len(features)),
        grades,
        penalty=0.1,
    )
    assert fitted_model.weights[:3] == pytest.approx([1, 2, 3], abs=0.1)
    assert fitted_model.weights[3:].max(initial=0) < 0.15
    assert np.diff(fitted_model.thresholds) == pytest.approx([1.5, 1.0], abs=0.1)


def test_predicts_correct_grade_for_unseen_texts(spark, model):
    unseen_df = documents(
        spark, [(i, make_graded_text(i, i % 4)) for i in range(1000, 1100)]
    )
    for row in score_toxicity(unseen_df, model).collect():
        assert (row.grade, row.toxic) == (row.doc_id % 4, row.doc_id % 4 > 0)
        assert row.severity == pytest.approx(row.grade, abs=0.3)


def test_drop_toxic_keeps_edge_cases_and_detects_toxic_word_at_end_of_long_text(
    spark, model
):
    clean_rows = [(None, text) for text in [*EDGE_CASE_TEXTS, "one"]]
    docs_df = documents(spark, [*clean_rows, (1, prose(1, 600_000) + " (BLORGish)")])
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert [(row.doc_id, row.text) for row in filtered_df.collect()] == clean_rows


def test_save_and_load_preserve_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model.json"))
    loaded_model = ToxicityModel.load(spark, str(tmp_path / "model.json"))
    docs_df = documents(spark, [(1, make_graded_text(1, 2))])
    assert (
        score_toxicity(docs_df, loaded_model).collect()
        == score_toxicity(docs_df, model).collect()
    )


def test_model_fitted_without_labels_predicts_non_toxic(spark):
    docs_df = documents(spark, [(1, make_graded_text(1, 3))])
    fitted_model = ToxicityModel.fit_flags(
        docs_df, create_small_df(spark, [], "doc_id bigint, toxic int"), "toxic"
    )
    assert score_toxicity(docs_df, fitted_model).collect() == [(1, 0.0, 0, 0.0, False)]


def test_held_out_recall_and_precision_on_sample_data(spark, sample_data):
    folder = sample_data.replace("sf0.01", "sf0.1")
    docs_df, labels_df = (
        read_corpus_table(spark, folder, table) for table in ("documents", "labels")
    )
    fitted_model = ToxicityModel.fit_flags(
        docs_df, labels_df.where("doc_id % 4 > 0"), "toxic"
    )
    assert len(fitted_model.ordinal.thresholds) == 2
    held_out_df = labels_df.where("doc_id % 4 = 0").selectExpr(
        "doc_id", "toxic = 1 AS flagged"
    )
    rows = score_toxicity(docs_df, fitted_model).join(held_out_df, "doc_id").collect()
    true_positives = sum(row.toxic and row.flagged for row in rows)
    assert true_positives / sum(row.flagged for row in rows) > 0.8
    assert true_positives / sum(row.toxic for row in rows) > 0.95
