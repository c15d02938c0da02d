"""Tests for table write optimizations, which must apply in any Spark session."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from careops.session import HUGE_METHOD_LIMIT_KEY, compilable_methods
from careops.sources.files import Folder
from careops.sources.tables import StoredTable


@pytest.fixture
def plain_session(spark):
    """Return a session without the recommended codegen method size limit."""
    session = spark.newSession()
    session.conf.unset(HUGE_METHOD_LIMIT_KEY)
    return session


@pytest.mark.parametrize(("own", "applied"), [(None, "8000"), ("20000", "20000")])
def test_write_sets_huge_method_limit_unless_already_configured(
    plain_session, tmp_path, monkeypatch, own, applied
):
    original_write = DataFrameWriter.parquet
    observed_limits = []

    def record_limit_and_write(writer, *args, **kwargs):
        observed_limits.append(plain_session.conf.get(HUGE_METHOD_LIMIT_KEY))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_limit_and_write)
    if own:
        plain_session.conf.set(HUGE_METHOD_LIMIT_KEY, own)
    StoredTable(Folder(plain_session, str(tmp_path)), "numbers").replace(
        plain_session.range(3)
    )
    assert observed_limits == [applied]
    assert plain_session.conf.get(HUGE_METHOD_LIMIT_KEY, None) == own


def test_huge_method_limit_is_unset_only_after_last_overlapping_write(plain_session):
    with pytest.raises(RuntimeError), compilable_methods(plain_session):
        with compilable_methods(plain_session):
            pass
        assert plain_session.conf.get(HUGE_METHOD_LIMIT_KEY) == "8000"
        raise RuntimeError("stopped for the test")
    assert plain_session.conf.get(HUGE_METHOD_LIMIT_KEY, None) is None


def test_only_surrogate_keys_skip_dictionary_encoding_and_min_max_stats(
    spark, tmp_path
):
    visits_df = spark.range(0, 100, 1, 1).selectExpr(
        "sha2(string(id % 2), 256) AS visit_sk", "string(id % 2) AS visit_id"
    )
    table = StoredTable(Folder(spark, str(tmp_path)), "visits")
    table.replace(visits_df)
    (file,) = Path(tmp_path).rglob("*.parquet")
    sk_column, id_column = map(pq.read_metadata(file).row_group(0).column, (0, 1))
    assert not sk_column.has_dictionary_page and not (
        sk_column.statistics and sk_column.statistics.has_min_max
    )
    assert id_column.has_dictionary_page and id_column.statistics.has_min_max
    assert table.read().filter("visit_sk = sha2('1', 256)").count() == 50
