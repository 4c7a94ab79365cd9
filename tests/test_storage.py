from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_transaction,
    make_user,
    write_tables,
)
from txnrisk.plans import features, features_sql
from txnrisk.sources import database, files, scratch, warehouse
from txnrisk.sources.catalog import Catalog
from txnrisk.sources.database import Database
from txnrisk.sources.warehouse import Warehouse


def rows(spark, *pairs):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(repr, pairs))} AS pairs(key, text)"
    )


def read_sorted_rows(table):
    return sorted(map(tuple, table.read().collect()))


def test_create_append_replace_and_drop(spark):
    table = Warehouse(spark).table("notes")
    assert not table.drop().exists()
    assert read_sorted_rows(table.create("key int, text string")) == []
    table.append(rows(spark, (1, "a"))).create("other int")
    snapshot_df = table.read()
    table.append(rows(spark, (2, "b")))
    assert read_sorted_rows(table) == [(1, "a"), (2, "b")]
    assert snapshot_df.count() == 1
    assert table.replace(spark.range(1)).read().columns == ["id"]
    with pytest.raises(FileNotFoundError):
        table.drop().read()


def test_catalog_tables_are_created_replaced_and_dropped_without_deleting_files(
    spark, tmp_path
):
    catalog = Catalog(spark, str(tmp_path))
    catalog.create("notes", "key int, text string")
    catalog.append("notes", rows(spark, (1, "a")).select("text", "key"))
    catalog.create("notes", "other int")
    with pytest.raises(PySparkException):
        catalog.replace(
            "notes",
            spark.range(1).selectExpr("if(id = 0, raise_error('stop'), id) AS id"),
        )
    assert spark.sql("SELECT * FROM notes").collect() == [(1, "a")]
    old_files = catalog.read("notes").inputFiles()
    catalog.replace("notes", spark.range(1))
    assert catalog.read("notes").collect() == [(0,)]
    for _ in range(2):
        catalog.drop("notes")
    assert not catalog.exists("notes") and all(
        files.exists(spark, path) for path in old_files
    )


def test_feature_table_is_queryable_with_sql(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, transactions=[make_transaction("t", "a")], users=[make_user("a")]
    )
    features.feature_table(spark, data_dir, catalog_name="training_rows")
    assert_matches_sql(
        spark.sql("SELECT * FROM training_rows"), data_dir, features_sql.TRAINING_TABLE
    )


def test_failed_write_leaves_table_unchanged(spark):
    table = Warehouse(spark).table("notes").replace(rows(spark, (1, "old")))
    failing_df = spark.range(0, 8, 1, 8).selectExpr(
        "int(id) AS key", "if(id = 7, raise_error('stop'), 'new') AS text"
    )
    for write in (table.replace, table.append):
        with pytest.raises(PySparkException):
            write(failing_df)
        assert read_sorted_rows(table) == [(1, "old")]
    assert read_sorted_rows(table.append(rows(spark, (2, "new")))) == [
        (1, "old"),
        (2, "new"),
    ]


def test_upserts_update_delete_and_compact_into_snapshot(spark, monkeypatch):
    monkeypatch.setattr(warehouse, "MAX_PENDING_UPSERTS", 3)
    outputs = Warehouse(spark)
    table = outputs.table("notes", key=["key"]).replace(
        rows(spark, (1, "a"), (2, "b"), (3, "c"))
    )
    table.upsert(
        rows(spark, (1, "gone"), (2, "B"), (4, "d")),
        delete_where=F.col("text") == "gone",
    )
    table.upsert(
        rows(spark, (4, "gone"), (1, "back")), delete_where=F.col("text") == "gone"
    )
    assert read_sorted_rows(outputs.table("notes")) == [(1, "back"), (2, "B"), (3, "c")]
    table.upsert(rows(spark, (3, "C")))
    assert table.versions.latest().label == "snapshot"
    assert read_sorted_rows(table) == [(1, "back"), (2, "B"), (3, "C")]


def test_staged_files_are_written_to_shared_folder(spark):
    shared_dir = scratch.get_shared_folder(spark).removeprefix("file:")
    assert all(
        shared_dir in path for path in scratch.stage(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_unless_session_is_local():
    def make_mock_session(master):
        context = Mock(master=master, getCheckpointDir=lambda: None)
        return Mock(sparkContext=context, conf={})

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_mock_session("yarn"))
    local_session = make_mock_session("local[8]")
    shared_dir = scratch.get_shared_folder(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)


def test_scratch_scope_deletes_only_files_staged_inside_it(spark):
    outer_df = scratch.stage(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_files = scratch.stage(outer_df).inputFiles()
    assert outer_df.count() == 3 and not any(
        files.exists(spark, path) for path in scoped_files
    )


def test_jdbc_table_is_rewritten_when_task_retry_duplicates_rows(spark, monkeypatch):
    original_jdbc, attempts = DataFrameWriter.jdbc, []

    def write_duplicates_on_first_attempt(writer, url, table, mode, properties):
        original_jdbc(writer, url, table, mode, properties)
        if not attempts:
            original_jdbc(writer, url, table, "append", properties)
        attempts.append(table)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_duplicates_on_first_attempt)
    db = Database.from_session(spark)
    db.replace_table(spark.range(50), "numbers")
    result_df = db.read_table(spark, "numbers", split_by="id")
    assert len(attempts) == 2 and result_df.rdd.getNumPartitions() == db.connections
    assert_same_rows(result_df.collect(), spark.range(50).collect())


def test_cluster_session_requires_jdbc_url(spark, monkeypatch):
    monkeypatch.setattr(database, "is_local", lambda _: False)
    with pytest.raises(RuntimeError, match="jdbc.url"):
        Database.from_session(spark)

    # The URL and password are dummy values; no connection is opened.
    settings = {
        "url": "jdbc:postgresql://db.invalid/risk",
        "password": "made-up",
        "connections": "3",
    }
    for key, value in settings.items():
        spark.conf.set(database.SETTINGS_PREFIX + key, value)
    try:
        db = Database.from_session(spark)
    finally:
        for key in settings:
            spark.conf.unset(database.SETTINGS_PREFIX + key)
    assert db == Database(settings["url"], {"password": "made-up"}, 3)
    assert "made-up" not in repr(db)
