"""Tests for corpus jobs against independent reference SQL queries on the sample tables."""

import pytest

from careops.llm import queries
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "job",
    [
        queries.repeated_passages,
        queries.url_verdicts,
        queries.quality_verdicts,
        queries.set_phrases,
    ],
)
def test_job_matches_reference_sql(spark, data_dir, job):
    sf_dir = str(data_dir / "sf0.01")
    assert (
        assert_matches_sql(
            job(spark, sf_dir), queries.load_expected_sql(job.__name__), sf_dir
        )
        > 0
    )
