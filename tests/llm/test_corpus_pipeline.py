from collections import Counter

import pytest

import corpus_pipeline
from atalaya.session import create_small_df, stage
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose

COLUMNS = "doc_id bigint, text string, source string"
CLEAN_ROWS = [(i, prose(i, 60), ["a", "b", None][i % 3]) for i in range(150)]
# "blorg" is a placeholder for a toxic term.
TOXIC_ROWS = [(i, f"{prose(i, 60)} blorg, you blorg", "a") for i in range(200, 240)]
ROWS = [
    *CLEAN_ROWS,
    *TOXIC_ROWS,
    *[
        (300, CLEAN_ROWS[0][1], "a"),
        (301, f"{CLEAN_ROWS[1][1]} and more", "b"),
        CLEAN_ROWS[2],
        (None, prose(999, 20_000), "b"),
    ],
    *((400 + i, text, "a") for i, text in enumerate(EDGE_CASE_TEXTS)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    documents(spark, ROWS, COLUMNS).write.parquet(str(path / "documents.parquet"))
    labels = [
        (row[0], int(row in TOXIC_ROWS)) for row in CLEAN_ROWS[:100] + TOXIC_ROWS[:30]
    ] + [(None, 1), (120, None)]
    create_small_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        str(path / "labels.parquet")
    )
    return str(path)


def test_each_stage_removes_expected_rows(spark, folder, monkeypatch):
    staged_dfs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "stage",
        lambda df: staged_dfs.append(stage(df)) or staged_dfs[-1],
    )
    token_rows = corpus_pipeline.run(spark, folder).collect()
    assert all(
        df.dtypes == documents(spark, [], COLUMNS).dtypes for df in staged_dfs[:-1]
    )
    non_toxic, exact_deduped, near_deduped, mixed, encoded = (
        Counter(row.doc_id for row in df.collect()) for df in staged_dfs
    )
    assert Counter(row[0] for row in ROWS) - non_toxic == Counter(
        row[0] for row in TOXIC_ROWS
    )
    assert non_toxic - exact_deduped == Counter([0, 2, 400])
    assert exact_deduped - near_deduped == Counter([301])
    assert set(mixed) <= set(near_deduped) and set(mixed.values()) == {1, 2}
    assert encoded == mixed
    assert all(
        row.lossless and 4 * row.n_tokens == len(row.token_ids) > 0
        for row in token_rows
    )


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_stages_accept_empty_input(spark, folder, name, apply):
    assert apply(spark, stage(documents(spark, [], COLUMNS)), folder).collect() == []
