"""Tests for loading landed files and the transaction feed. All invalid records here are synthetic."""

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_landed_file,
    make_message,
    make_transaction,
    write_table,
    write_tables,
)
from txnrisk.plans import loading, loading_sql
from txnrisk.sources.deliveries import read_delivered_lines
from txnrisk.sources.inputs import read_table
from txnrisk.sources.layouts import (
    COUNTRIES,
    CURRENCY_DETAILS,
    FRAUDSTERS,
    TRANSACTIONS,
    FieldSpec,
    TableLayout,
)
from txnrisk.sources.warehouse import Warehouse

HEADER = "CCY,EXPONENT,IS_CRYPTO"
MALFORMED_FILE = (
    HEADER,
    "GBP,2,False",
    "GBP,2,f",
    "BTC,,1",
    "EUR,two,",
    "MUCHTOOLONGCODE,2,0",
    "",
    'U"SD,2,0',
    'EUR,"2",n',
)


def make_uuid(number):
    return f"abcdef00-0000-4000-8000-{number:012d}"


def make_transaction_line(key, amount=1):
    return f"GBP,{amount},COMPLETED,2024-01-01 00:00:00,,,chip,{make_uuid(0)},ATM,ALDER,{key},1"


def test_counts_all_constraint_violations(spark, tmp_path):
    lines = make_landed_file(1, "currency_details", *MALFORMED_FILE) + make_landed_file(
        2, "currency_details", HEADER, "BTC,8,t"
    )
    violations = loading.constraint_check(
        spark, write_tables(tmp_path, csv_lines=lines), [CURRENCY_DETAILS]
    )
    expected = [
        ("ccy", "duplicate_key", 2, 2),
        ("ccy", "too_long", 1, 1),
        ("exponent", "bad_type", 1, 1),
        ("is_crypto", "not_null", 1, 1),
        ("*", "malformed", 2, 1),
    ]
    assert_same_rows(violations.drop("table_name").collect(), expected)


def test_each_record_is_loaded_or_quarantined_with_reason(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, csv_lines=make_landed_file(1, "currency_details", *MALFORMED_FILE)
    )
    warehouse = Warehouse(spark)
    loaded = loading.load_records(
        read_delivered_lines(spark, data_dir), CURRENCY_DETAILS, warehouse
    )
    assert_same_rows(
        loaded.collect(),
        [("GBP", 2, False, 1, 2), ("BTC", None, True, 1, 4), ("EUR", 2, False, 1, 9)],
    )
    reasons = {
        3: "ccy:duplicate_key",
        5: "exponent:bad_type,is_crypto:not_null",
        6: "ccy:too_long",
        7: "*:malformed",
        8: "*:malformed",
    }
    expected = [
        (1, "currency_details", line_no, MALFORMED_FILE[line_no - 1], reason)
        for line_no, reason in reasons.items()
    ]
    assert_same_rows(
        warehouse.table("currency_details_quarantine").read().collect(), expected
    )


def test_deduplicates_skewed_key(spark, as_if_large, tmp_path):
    lines = make_landed_file(
        1, "currency_details", HEADER, *(f"GBP,{n},f" for n in range(200)), "EUR,2,f"
    )
    loaded = loading.load_records(
        read_delivered_lines(spark, write_tables(tmp_path, csv_lines=lines)),
        CURRENCY_DETAILS,
        Warehouse(spark),
    )
    assert_same_rows(
        loaded.select("ccy", "exponent").collect(), [("GBP", 0), ("EUR", 2)]
    )


def test_files_load_atomically(spark, tmp_path):
    lines = [
        *make_landed_file(1, "currency_details", HEADER, "GBP,2,f", "EUR,two,f"),
        *make_landed_file(2, "currency_details", HEADER, "GBP,2,f", "gbp,2,f"),
        *make_landed_file(3, "currency_details", HEADER, "GBP,2,f", "USD,2,f"),
        *make_landed_file(4, "currency_details", HEADER, "USD,2,f"),
        *make_landed_file(5, "currency_details", HEADER),
        *make_landed_file(
            1, "fraudsters", "USER_ID", make_uuid(1), make_uuid(1).upper()
        ),
        *make_landed_file(1, "countries", "header", "GB,,,,", "GB,,,,"),
        *make_landed_file(1, "undeclared", "header", "anything"),
    ]
    data_dir = write_tables(tmp_path, csv_lines=lines)
    out_dir = str(tmp_path / "out")
    expected = [
        (1, "currency_details", 2, 1, "invalid", 0),
        (2, "currency_details", 2, 0, "loaded", 2),
        (3, "currency_details", 2, 0, "conflict", 0),
        (4, "currency_details", 1, 0, "conflict", 0),
        (5, "currency_details", 0, 0, "loaded", 0),
        (1, "fraudsters", 2, 0, "invalid", 0),
        (1, "countries", 2, 0, "loaded", 2),
    ]
    for _ in range(2):
        report = loading.ingest(
            spark, data_dir, out_dir, [CURRENCY_DETAILS, FRAUDSTERS, COUNTRIES]
        )
        assert_same_rows(report.collect(), expected)


def test_ingest_steps_are_optional_and_reruns_are_incremental(spark, tmp_path):
    out_dir = str(tmp_path / "out")
    table = Warehouse(spark, out_dir).table("currency_details")

    def run_ingest(data_dir, **steps):
        report = loading.ingest(spark, data_dir, out_dir, [CURRENCY_DETAILS], **steps)
        return {row.batch_id: (row.status, row.rows_loaded) for row in report.collect()}

    first_dir = write_tables(
        tmp_path / "first",
        csv_lines=make_landed_file(5, "currency_details", HEADER, "GBP,2,f"),
    )
    assert run_ingest(first_dir, load=False) == {5: ("loaded", 0)}
    assert table.read().count() == 0
    assert run_ingest(first_dir, drop=False, create=False) == {5: ("loaded", 1)}

    new_lines = make_landed_file(1, "currency_details", HEADER, "GBP,9,f")
    new_lines += make_landed_file(6, "currency_details", HEADER, "EUR,2,f")
    second_dir = write_tables(tmp_path / "second", csv_lines=new_lines)
    for _ in range(2):
        assert run_ingest(second_dir, drop=False) == {
            1: ("conflict", 0),
            6: ("loaded", 1),
        }
    assert_same_rows(
        table.read().collect(), [("GBP", 2, False, 5), ("EUR", 2, False, 6)]
    )

    with pytest.raises(ValueError, match="created again"):
        run_ingest(second_dir, create=False)
    assert table.exists()
    run_ingest(second_dir, create=False, load=False)
    assert not table.exists()


def test_ingested_tables_are_readable_by_downstream_jobs(spark, tmp_path):
    (tmp_path / "transactions.csv").write_text(
        f"header\n{make_transaction_line(make_uuid(1))}\n"
    )
    out_dir = str(tmp_path / "out")
    loading.ingest(spark, str(tmp_path), out_dir, [TRANSACTIONS])
    loaded = read_table(spark, out_dir, "transactions")
    assert loaded.columns == TRANSACTIONS.columns and [
        row.id for row in loaded.collect()
    ] == [make_uuid(1)]
    with pytest.raises(FileNotFoundError, match="users.parquet"):
        read_table(spark, out_dir, "users")


def test_append_preserves_existing_rows_and_is_idempotent(spark, tmp_path):
    records = (
        make_transaction_line(make_uuid(1).upper()),
        make_transaction_line(make_uuid(2)),
        "cut",
    )
    lines = make_landed_file(3, "transactions", "header", *records)
    data_dir = write_tables(
        tmp_path,
        transactions=[make_transaction(make_uuid(1), "a", amount=77)],
        csv_lines=lines,
    )
    out_dir = str(tmp_path / "out")
    for _ in range(2):
        target = loading.append_transactions(spark, data_dir, out_dir)
        assert_same_rows(
            target.select("id", "amount", "batch_id").collect(),
            [(make_uuid(1), 77, None), (make_uuid(2), 1, 3)],
        )
        quarantine = (
            Warehouse(spark, out_dir).table("appended_transactions_quarantine").read()
        )
        assert dict(quarantine.select("line_no", "reason").collect()) == {
            2: "id:already_stored",
            4: "*:malformed",
        }


def test_merge_upserts_latest_valid_message_regardless_of_arrival_order(
    spark, tmp_path
):
    existing = [
        make_transaction("kept", "a"),
        make_transaction("changed", "a", merchant_country="GBR"),
    ]
    early_batch = [
        make_message(5, "changed", "b"),
        make_message(5, "changed", "b"),
        make_message(2, "new", "a"),
        make_message(9, "kept", None),
    ]
    late_batch = [
        make_message(4, "changed", "c"),
        make_message(3, "new", "d"),
        make_message(8, None, "a"),
    ]
    data_dir = write_tables(
        tmp_path, transactions=existing, transaction_feed=early_batch
    )
    out_dir = str(tmp_path / "out")
    loading.merge_transaction_feed(spark, data_dir, out_dir)
    write_table(data_dir, "transaction_feed", late_batch, part=1)

    for _ in range(2):
        merged = loading.merge_transaction_feed(spark, data_dir, out_dir)
        assert_matches_sql(merged, data_dir, loading_sql.MERGED_TRANSACTIONS)
    expected = [
        ("kept", None, "kept"),
        ("changed", 5, "updated"),
        ("new", 3, "inserted"),
    ]
    assert_same_rows(
        merged.select("id", "message_id", "change_kind").collect(), expected
    )
    quarantine = Warehouse(spark, out_dir).table("feed_quarantine").read()
    assert dict(quarantine.select("message_id", "reason").collect()) == {
        9: "user_id:not_null",
        8: "id:not_null",
    }


def test_rejects_invalid_layouts():
    with pytest.raises(ValueError, match="unknown kind"):
        FieldSpec("amount", "money")
    with pytest.raises(ValueError, match="required column"):
        TableLayout("notes", (FieldSpec("id"),), key="id")
