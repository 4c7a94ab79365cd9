import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_folder,
    make_logged_score,
    make_message,
    count_shuffled_rows,
    query_rows,
    make_transaction,
    write_table,
    write_tables,
)
from txnrisk.functions.risk import predict
from txnrisk.models.dataset import TrainingData
from txnrisk.models.recipes import Trainer
from txnrisk.operators.changes import ChangeSet, to_versions
from txnrisk.plans import history_sql, loading
from txnrisk.plans.ledger import TransactionVersionStore
from txnrisk.plans.training import WEIGHTED_MODEL
from txnrisk.sources.inputs import read_tables
from txnrisk.sources.scratch import stage
from txnrisk.sources.warehouse import VersionedTable, Warehouse
from txnrisk.streaming import scores, scores_sql, transactions, transactions_sql
from txnrisk.streaming.runner import Pace

ONE_FILE_AT_A_TIME = Pace(files_per_batch=1)

STREAMS = {
    transactions.stream_user_profile: (
        "transaction_feed",
        transactions_sql.FEED_USER_PROFILES,
    ),
    transactions.stream_history_features: (
        "transactions",
        history_sql.HISTORY_FEATURES,
    ),
    scores.stream_user_actions: ("model_scores", scores_sql.CURRENT_ACTIONS),
    scores.stream_agent_alerts: ("model_scores", scores_sql.OPEN_ALERTS),
    scores.stream_daily_score_monitor: ("model_scores", scores_sql.DAILY_SCORES),
}


def source(table_name):
    return pq.read_table(f"{data_folder('sf0.01')}/{table_name}.parquet")


def split_randomly(table_name, num_parts):
    rows = source(table_name).to_pylist()
    random.Random(3).shuffle(rows)
    return [rows[start::num_parts] for start in range(num_parts)]


def fail_after_write(write):
    def write_then_raise(*args, **kwargs):
        write(*args, **kwargs)
        raise InterruptedError

    return write_then_raise


@pytest.mark.parametrize("job", STREAMS)
def test_stream_matches_batch_with_out_of_order_input_and_mid_batch_failure(
    spark, tmp_path, monkeypatch, job
):
    table_name, expected_sql = STREAMS[job]
    data_dir = str(tmp_path / "data")
    out_dir = str(tmp_path / "out")
    write_table(data_dir, "users", source("users"))
    first_part, *remaining_parts = split_randomly(table_name, 3)
    write_table(data_dir, table_name, first_part)
    assert_matches_sql(job(spark, data_dir, out_dir), data_dir, expected_sql)

    for part, rows in enumerate(remaining_parts, 1):
        write_table(data_dir, table_name, rows, part)
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(
            VersionedTable, "upsert", fail_after_write(VersionedTable.upsert)
        )
        job(spark, data_dir, out_dir, pace=ONE_FILE_AT_A_TIME)
    assert_matches_sql(
        job(spark, data_dir, out_dir, pace=ONE_FILE_AT_A_TIME), data_dir, expected_sql
    )


def test_message_cleaning_is_idempotent_on_batch_replay(spark, tmp_path, either_size):
    data_dir = str(tmp_path / "data")
    out_dir = str(tmp_path / "out")
    write_table(data_dir, "users", source("users"))
    first_part, *remaining_parts = split_randomly("transaction_feed", 3)
    write_table(data_dir, "transaction_feed", first_part)
    cleaned_df = transactions.stream_clean_transactions(spark, data_dir, out_dir)
    assert_matches_sql(cleaned_df, data_dir, transactions_sql.CLEANED_MESSAGES)

    # Simulate a crash after a micro-batch is written but before it is committed to the checkpoint.
    commits = list(tmp_path.glob("out/*_checkpoint/commits/*"))
    assert commits
    for commit in commits:
        commit.unlink()
    for part, rows in enumerate(remaining_parts, 1):
        write_table(data_dir, "transaction_feed", rows, part)
    cleaned_df = transactions.stream_clean_transactions(
        spark, data_dir, out_dir, ONE_FILE_AT_A_TIME
    )
    assert_matches_sql(cleaned_df, data_dir, transactions_sql.CLEANED_MESSAGES)


def test_unaffected_users_are_filtered_before_aggregation(spark, tmp_path, as_if_large):
    # Summing user b's amounts would overflow and fail the query.
    amounts = {"a": 2, "b": 2**62}
    rows = [
        make_transaction(f"{user}{n}", user, amount_usd=amounts[user])
        for user in amounts
        for n in range(3)
    ]
    data_dir = write_tables(
        tmp_path, transactions=rows, transaction_feed=[make_message(1, "new", "a")]
    )
    stored_df, feed_df = read_tables(
        spark, data_dir, "transactions", "transaction_feed"
    )
    history_df = ChangeSet.of(
        TransactionVersionStore(Warehouse(spark), "ledger", stored_df).find, feed_df
    ).histories.filter("NOT is_revised")
    assert history_df.select("user_id", "amount_usd").collect() == [("a", 6)]


@pytest.mark.parametrize("starts_empty", [False, True])
def test_version_store_lookup_does_not_shuffle_unmatched_rows(
    spark, tmp_path, as_if_large, starts_empty
):
    rows = [make_transaction(f"t{i}", f"u{i // 2}") for i in range(2000)]
    (stored_df,) = read_tables(
        spark, write_tables(tmp_path, transactions=rows), "transactions"
    )
    store = TransactionVersionStore(
        Warehouse(spark), "ledger", None if starts_empty else stored_df
    )
    if starts_empty:
        store.applied.upsert(to_versions(stored_df))
    for message_id in (1, 2):
        store.applied.upsert(to_versions(stored_df.filter("id = 't0'"), message_id))

    keys_df = stage(spark.sql("SELECT 't0' AS id, 'u0' AS user_id"))
    for key, expected in {
        "id": [("t0", 2)],
        "user_id": [("t0", 2), ("t1", None)],
    }.items():
        matched_df = store.find(keys_df, key).select("id", "message_id")
        assert sorted(matched_df.collect()) == expected
        assert 0 < count_shuffled_rows(matched_df) < 50

    store.applied.upsert(
        to_versions(
            stored_df.filter("id = 't1'").replace("u0", "someone else", "user_id"), 3
        )
    )
    assert [row.id for row in store.find(keys_df, "user_id").collect()] == ["t0"]


def test_incomplete_messages_are_quarantined_once(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        transaction_feed=[make_message(1, "t1", None), make_message(2, "t2", "a")],
    )
    write_table(data_dir, "transaction_feed", [make_message(1, "t1", None)], part=1)
    out_dir = str(tmp_path / "out")
    assert (
        transactions.stream_clean_transactions(
            spark, data_dir, out_dir, ONE_FILE_AT_A_TIME
        ).count()
        == 1
    )
    quarantine_df = spark.read.parquet(f"{out_dir}/clean_messages_quarantine")
    assert quarantine_df.select("message_id", "reason").collect() == [
        (1, "user_id:not_null")
    ]


def test_profile_is_deleted_when_only_transaction_is_reassigned(spark, tmp_path):
    data_dir = write_tables(tmp_path, transaction_feed=[make_message(1, "t1", "a")])
    out_dir = str(tmp_path / "out")
    assert [
        row.user_id
        for row in transactions.stream_user_profile(spark, data_dir, out_dir).collect()
    ] == ["a"]
    write_table(data_dir, "transaction_feed", [make_message(2, "t1", "b")], part=1)
    assert [
        row.user_id
        for row in transactions.stream_user_profile(spark, data_dir, out_dir).collect()
    ] == ["b"]


def test_late_arriving_lock_retracts_alert(spark, tmp_path):
    score_log = [
        make_logged_score("t2", "a", 0.3, time="2024-01-02"),
        make_logged_score("t3", "a", 0.9, time="2024-01-03"),
    ]
    data_dir = write_tables(tmp_path, model_scores=score_log)
    out_dir = str(tmp_path / "out")

    def get_transaction_ids_by_action():
        return dict(
            scores.stream_agent_alerts(spark, data_dir, out_dir)
            .select("action", "transaction_id")
            .collect()
        )

    assert get_transaction_ids_by_action() == {"ALERT_AGENT": "t2", "LOCK": "t3"}
    write_table(
        data_dir,
        "model_scores",
        [make_logged_score("t1", "a", 0.31, time="2024-01-01")],
        part=1,
    )
    assert get_transaction_ids_by_action() == {"LOCK": "t1"}


def test_uses_rocksdb_state_store_without_changing_session_conf(spark, tmp_path):
    original_conf = spark.conf.getAll
    data_dir = write_tables(tmp_path, model_scores=[make_logged_score("t1", "a", 0.2)])
    scores.stream_user_actions(spark, data_dir, str(tmp_path / "out"))
    assert "RocksDB" in (tmp_path / "out/live_actions_checkpoint/offsets/0").read_text()
    assert spark.conf.getAll == original_conf


def test_streaming_scores_match_batch_scores_on_merged_table(
    spark, tmp_path, monkeypatch
):
    data_dir = str(tmp_path / "data")
    out_dir = str(tmp_path / "out")
    for table_name in ("transactions", "users"):
        write_table(data_dir, table_name, source(table_name))
    stored_df, users_df = read_tables(spark, data_dir, "transactions", "users")
    model = Trainer(
        TrainingData.split_within_users(stored_df, users_df), trees=3
    ).weighted()
    model.save(Warehouse(spark, out_dir).versions(WEIGHTED_MODEL))
    monkeypatch.delattr(Trainer, "weighted")

    for part, rows in enumerate(split_randomly("transaction_feed", 2)):
        write_table(data_dir, "transaction_feed", rows, part)
        streamed_df = transactions.stream_score_transactions(spark, data_dir, out_dir)

    batch_df = model.score(
        loading.merge_transaction_feed(spark, data_dir), users_df
    ).withColumn("prediction", predict())
    expected = (
        batch_df.filter("message_id IS NOT NULL").select(*streamed_df.columns).collect()
    )
    assert len(expected) == sum(
        row[1] for row in query_rows(data_dir, transactions_sql.FEED_USER_PROFILES)
    )
    assert_same_rows(streamed_df.collect(), expected)
