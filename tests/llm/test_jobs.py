import re

import pytest

from atalaya.llm import jobs
from atalaya.llm.sql import equivalent_sql
from tests.comparison import assert_same_rows, run_sql


@pytest.mark.parametrize(
    ("name", "sql"), equivalent_sql().items(), ids=equivalent_sql()
)
def test_jobs_match_equivalent_sql(spark, sample_data, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sample_data), run_sql(sql, sample_data))


@pytest.mark.parametrize(
    ("job", "absent"),
    [
        (jobs.secret_report, "Exchange|Python|Arrow"),
        (jobs.byte_bpe_round_trip, "Exchange"),
    ],
)
def test_per_document_jobs_prune_columns_and_avoid_shuffles(
    spark, sample_data, capsys, job, absent
):
    job(spark, sample_data).explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    assert not re.search(absent, plan)
