"""Tests for reading and staging raw feeds and resolving scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest

from careops import Warehouse
from careops.jobs.quality import staging_validation
from careops.jobs.streams import stream_trip_upsert
from careops.sources.files import Folder
from careops.sources.raw import FeedSchemaError
from careops.sources.scratch import discarding_steps, materialize, new_scratch_dir
from tests.support import rows, table_schema


def test_missing_column_error_includes_column_name(landing):
    landing.add_file(
        "raw_appointment",
        table_schema("raw_appointment").empty_table().drop_columns(["notes"]),
    )
    with pytest.raises(
        FeedSchemaError, match="raw_appointment lacks the declared columns notes$"
    ):
        landing.warehouse().read("stg_appointment")


def test_missing_nested_field_fails_only_affected_feed(landing):
    schema = table_schema("raw_catalog")
    incomplete_field = pa.field(
        "center", pa.struct([("center_id", pa.string()), ("center_name", pa.string())])
    )
    landing.add_file(
        "raw_catalog",
        schema.set(schema.get_field_index("center"), incomplete_field).empty_table(),
    )
    assert landing.warehouse().read("stg_task_template").count() == 0
    with pytest.raises(FeedSchemaError, match="center.region$"):
        landing.warehouse().read("stg_center")


def test_missing_table_error_includes_table_name(landing):
    with pytest.raises(FileNotFoundError, match="raw_medication"):
        landing.warehouse().read("stg_medication")


def test_staging_drops_null_keys_but_not_blank_ones(landing):
    landing.add_empty_tables()
    landing.deliver(
        "provider", {"provider_id": "V1"}, {"provider_id": " ", "provider_name": ""}, {}
    )

    assert rows(landing.warehouse().read("stg_provider"), "provider_id") == [(" ",)]
    assert rows(landing.run(staging_validation).filter("rows_read > 0")) == [
        ("provider", 3, 1, 2)
    ]


def test_feeds_can_be_read_and_streamed_from_catalog_tables(spark, landing, tmp_path):
    landing.deliver("transportation", {"transport_id": "T", "participant_id": "p"})
    landing.deliver("center", {"center_id": " c1"})
    spark.sql(f"CREATE DATABASE bronze LOCATION '{tmp_path / 'bronze'}'")
    for table in ("raw_transportation", "raw_catalog"):
        extra_column_df = spark.read.parquet(
            f"{landing.raw_dir}/{table}.parquet"
        ).selectExpr("1 AS extra", "*")
        extra_column_df.write.format("orc").saveAsTable(f"bronze.{table}")
    spark.range(1).write.saveAsTable("bronze.raw_medication")

    warehouse = Warehouse(spark, "catalog:bronze", landing.settings)
    assert rows(warehouse.read("silver_center"), "center_id") == [("C1",)]
    assert rows(warehouse.read("silver_trip")) == rows(
        landing.warehouse().read("silver_trip")
    )
    assert rows(
        stream_trip_upsert(spark, "catalog:bronze", landing.settings), "participant_id"
    ) == [("P",)]
    with pytest.raises(FeedSchemaError, match="medication_id"):
        warehouse.read("stg_medication")


def _make_fake_session(master: str, conf: dict) -> SimpleNamespace:
    spark_context = SimpleNamespace(
        master=master, applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_scratch_dir_uses_configured_checkpoint_dir():
    session = _make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_dir(session, "step").startswith(
        "hdfs:///shared/careops/app/step-"
    )


def test_local_session_gets_scratch_dir_without_modifying_conf():
    conf = {}
    assert (
        Path(new_scratch_dir(_make_fake_session("local[2]", conf), "step"))
        .parents[2]
        .is_dir()
    )
    assert conf == {}


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_dir(_make_fake_session(master, {}), "step")


def test_cleanup_deletes_only_data_materialized_inside_context(spark):
    outer_df = materialize(spark.range(3))
    with discarding_steps(spark):
        (file,) = materialize(outer_df.coalesce(1)).inputFiles()
    assert Folder(spark, file.rpartition("/")[0]).glob("*") == []
    assert outer_df.count() == 3
