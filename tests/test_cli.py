"""End-to-end CLI tests covering arguments, stored tables and exit codes."""

from datetime import date

import pytest

from careops.cli import main
from careops.jobs import quality
from careops.operators.quality import UNIQUE, Check
from careops.plans import clock
from tests.support import rows


@pytest.fixture
def careops(spark, landing):
    options = [
        "--raw-dir",
        landing.raw_dir,
        "--warehouse-dir",
        landing.settings.warehouse_dir,
        "--as-of",
        "2024-02-01",
    ]
    return lambda *args: main([*args, *options], spark)


def test_list_does_not_require_spark_session(capsys):
    assert main(["list"]) == 0
    output = capsys.readouterr().out
    assert "mart_dispenser_candidates" in output and "warehouse_full_build" in output


def test_build_refresh_query_and_compact(careops, landing, capsys):
    landing.deliver(
        "clinical_visit", {"visit_id": "V1", "participant_id": "P"}, loaded="2024-01-01"
    )
    assert careops("build", "fact_visit", "--with-inputs") == 0
    assert careops("check", "fact_visit") == 0

    landing.deliver(
        "clinical_visit", {"visit_id": "v1", "participant_id": "P"}, loaded="2024-01-02"
    )
    assert careops("refresh", "silver_visit", "fact_visit") == 0
    assert careops("check", "fact_visit") == 1

    assert careops("sql", "SELECT concat(count(*), ' visits') FROM fact_visit") == 0
    assert "2 visits" in capsys.readouterr().out

    assert careops("compact", "silver_visit") == 0
    assert careops("superseded") == 0
    assert capsys.readouterr().out.count("/silver_visit/data/") == 2


def test_advance_logs_changes_since_previous_day(careops, landing, monkeypatch):
    monkeypatch.setattr(
        clock, "day_dependent_tables", lambda: ["mart_provider_compliance"]
    )
    landing.add_empty_tables()
    contract = {"provider_name": "Made up", "contract_start_date": date(2023, 1, 1)}
    providers = (
        {"provider_id": str(day), "contract_end_date": date(2024, 1, day)}
        for day in (30, 31)
    )
    landing.deliver("provider", *providers, **contract)
    assert careops("advance") == 0
    assert rows(landing.warehouse().read("clock_log")) == [
        (date(2024, 2, 1), "contract_active", "31", False)
    ]


def test_stream_and_run_job_with_output_dir(careops, landing, spark, tmp_path):
    landing.deliver("transportation", {"transport_id": "T", "participant_id": "p"})
    assert careops("stream", "trips") == 0
    assert landing.warehouse().table("live_trip").read().count() == 1

    assert (
        careops("run", "participant_trip_load", "--output", str(tmp_path / "load")) == 0
    )
    assert rows(spark.read.parquet(str(tmp_path / "load"))) == [("P", 1, 0, 0, None)]


def test_missing_feed_exits_with_status_1(careops):
    assert careops("show", "silver_trip") == 1
    assert careops("build", "silver_trip") == 1


@pytest.mark.parametrize(("visit_ids", "status"), [(["V1"], 0), (["V1", "v1"], 1)])
def test_published_table_checks_exits_with_status_1_on_failure(
    careops, landing, monkeypatch, visit_ids, status
):
    monkeypatch.setattr(quality, "is_built", lambda warehouse: True)
    monkeypatch.setattr(
        quality, "declared_checks", lambda: [Check("fact_visit", "visit_id", UNIQUE)]
    )
    landing.deliver(
        "clinical_visit",
        *({"visit_id": visit_id} for visit_id in visit_ids),
        participant_id="P"
    )
    assert careops("run", "published_table_checks") == status
