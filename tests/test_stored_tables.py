"""Test atomic writes to versioned tables, loads and restatements on them, and scratch space."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from shopledger import Dataset
from shopledger.plans.loads import ShopStore
from shopledger.sources import stored_table
from shopledger.sources.folders import HadoopPath
from shopledger.sources.literals import create_literal_df
from shopledger.sources.scratch import ScratchSpace, create_scratch_folder
from shopledger.sources.stored_table import VersionedTable
from tests.support import assert_rows, collect_rows, run_reference_sql

SCHEMA = "key string, value int"


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_literal_df(spark, SCHEMA, pairs)


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: VersionedTable(spark, str(tmp_path), SCHEMA, "key")


def test_upsert_replaces_all_rows_with_matching_keys(open_table, rows):
    table = open_table()
    assert_rows(table.read(), [])
    table.replace(rows(("a", 1), ("a", 2), ("b", 1), ("b", 1), (None, 1)))
    table.upsert(rows(("a", 3), ("c", 3), ("c", 4)))
    table.upsert(rows(("c", 5)))
    assert_rows(
        open_table().read(), [("a", 3), ("b", 1), ("b", 1), ("c", 5), (None, 1)]
    )


@pytest.mark.parametrize("write", [VersionedTable.replace, VersionedTable.upsert])
def test_failed_write_preserves_previous_version(open_table, rows, monkeypatch, write):
    open_table().replace(rows(("a", 1)))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(HadoopPath, "touch", Mock(side_effect=OSError("stopped")))
        write(open_table(), rows(("a", 2), ("b", 2)))
    assert_rows(open_table().read(), [("a", 1)])
    write(open_table(), rows(("a", 3)))
    assert_rows(open_table().read(), [("a", 3)])


def test_compaction_preserves_rows_and_limits_file_count(open_table, rows, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_UPSERTS", 2)
    table = open_table()
    for value in range(8):
        table.upsert(rows(("last", value), (f"k{value}", value)))
    assert_rows(
        table.read(), [("last", 7), *((f"k{value}", value) for value in range(8))]
    )
    assert table.version() == 8
    assert len(table.read().inputFiles()) <= 3


def test_writer_deletes_only_its_own_superseded_versions(open_table, rows, tmp_path):
    open_table().replace(rows(("a", 1)))
    table = open_table()
    for value in range(2, 6):
        table.replace(rows(("a", value)))
    assert sorted(int(path.name.split("-")[0]) for path in tmp_path.iterdir()) == [
        1,
        4,
        5,
    ]


def test_load_export_is_idempotent(spark, messy_dir, tmp_path):
    data = Dataset(spark, messy_dir)
    store = ShopStore(spark, str(tmp_path)).start_from(**data.shop()._asdict())
    store.load_export(data.export())
    first_load_rows = [collect_rows(table) for table in store.shop()]

    store = ShopStore(spark, str(tmp_path)).start_from(**data.shop()._asdict())
    for table, expected in zip(store.load_export(data.export()), first_load_rows):
        assert_rows(table.drop("action"), expected)
        assert table.where(F.col("action").isin("inserted", "updated")).isEmpty()


def test_load_export_is_atomic_across_tables(spark, messy_dir, tmp_path):
    data = Dataset(spark, messy_dir)
    store = ShopStore(spark, str(tmp_path)).start_from(**data.shop()._asdict())
    export = data.export()
    failing_df = export.products.withColumn(
        "product_id", F.raise_error("stopped").cast("string")
    )
    with pytest.raises(Exception, match="stopped"):
        store.load_export(export._replace(products=failing_df))
    for stored, original in zip(store.shop(), data.shop()):
        assert_rows(stored, collect_rows(original))


def test_scratch_space_deletes_superseded_tables(spark):
    with ScratchSpace() as scratch:
        first = scratch.keep(spark.range(3))
        second = scratch.keep_only(first)
        files = [HadoopPath(spark, df.inputFiles()[0]) for df in (first, second)]
        assert [file.exists() for file in files] == [
            False,
            True,
        ] and second.count() == 3
    assert not files[1].exists()


def make_fake_cluster_session(spark, checkpoint_dir):
    """Return a mock YARN session with the given shared checkpoint directory, which may be None."""
    session = Mock(
        _jvm=spark._jvm, _jsc=spark._jsc, conf={"spark.checkpoint.dir": checkpoint_dir}
    )
    session.sparkContext = Mock(master="yarn", getCheckpointDir=lambda: None)
    return session


def test_scratch_folder_is_created_in_checkpoint_dir(spark, tmp_path):
    scratch_dir = create_scratch_folder(make_fake_cluster_session(spark, str(tmp_path)))
    assert [str(path) for path in tmp_path.iterdir()] == [scratch_dir]


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(make_fake_cluster_session(spark, None))
