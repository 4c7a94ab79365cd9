"""Tests for CSV parsing and file reading. All malformed lines and edge-case values are synthetic."""

import itertools
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_landed_file, write_tables
from txnrisk.functions.csv_text import parse_value, split_fields
from txnrisk.operators.validation import ValidationResult
from txnrisk.plans import loading
from txnrisk.sources import deliveries
from txnrisk.sources.csv_files import read_with_inferred_schema
from txnrisk.sources.deliveries import read_delivered_lines
from txnrisk.sources.layouts import FieldSpec, TableLayout


def reference_split_fields(line):
    """Split on commas preceded by an even number of quotes and unquote each field. Return None if malformed."""
    tokens = [""]
    for char in line:
        if char == "," and tokens[-1].count('"') % 2 == 0:
            tokens.append("")
        else:
            tokens[-1] += char
    fields = []
    for token in tokens:
        if '"' not in token:
            fields.append(token or None)
        elif (
            len(token) > 1
            and token[0] == token[-1] == '"'
            and '"' not in token[1:-1].replace('""', "")
        ):
            fields.append(token[1:-1].replace('""', '"'))
        else:
            return None
    return fields


def test_split_fields_matches_reference_implementation(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in itertools.product('",a', repeat=length)
    ]
    lines += [
        '\\",a',
        '"\\",a',
        ' "a"',
        '"a" ',
        '"é,\n茶",😀\n',
        '"' + '""x' * 50_000 + '"',
        "a," * 50_000 + '""',
    ]
    actual_df = spark.createDataFrame(lines, "string").select(
        "value", split_fields(F.col("value"))
    )
    assert dict(actual_df.collect()) == {
        line: reference_split_fields(line) for line in lines
    }


UUID = "0a1b2c3d-0000-4000-8000-00000000abcd"
PARSE_CASES = {
    "int": {
        "+007": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        " 1": None,
        "1.0": None,
        "1\n": None,
        "١": None,
    },
    "bigint": {
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "0" * 30 + "5": 5,
        "": None,
        "-": None,
    },
    "boolean": {
        "T": True,
        "yEs": True,
        "1": True,
        "N": False,
        "FALSE": False,
        "on": None,
        "true ": None,
        "": None,
    },
    "date": {
        "2024-02-29": date(2024, 2, 29),
        "2023-02-29": None,
        "2024-2-9": None,
        "0000-01-01": None,
    },
    "uuid": {UUID.upper(): UUID, UUID.replace("-", ""): None, f"{{{UUID}}}": None},
    "timestamp_ntz": {
        "2024-03-10T02:30:00.5": datetime(2024, 3, 10, 2, 30, 0, 500_000),
        "2024-01-01 23:59:59.999999": datetime(2024, 1, 1, 23, 59, 59, 999_999),
        "2024-01-01 24:00:00": None,
        "2024-01-01 00:00:60": None,
        "2024-01-01 00:00:00.1234567": None,
        "2024-01-01 00:00:00Z": None,
        "2024-04-31 00:00:00": None,
        "2024-01-01": None,
    },
}


@pytest.mark.parametrize("kind", PARSE_CASES)
def test_parse_value_accepts_only_supported_formats(spark, kind):
    input_df = spark.range(1).select(
        F.explode(F.lit(list(PARSE_CASES[kind]))).alias("text")
    )
    assert (
        dict(input_df.select("text", parse_value(F.col("text"), kind)).collect())
        == PARSE_CASES[kind]
    )


def test_reads_directory_as_numbered_lines_across_file_splits(spark, tmp_path):
    currency_lines = [
        "ccy,exponent,is_crypto",
        *(f"C{n},2,f" for n in range(300)),
        "",
        "last",
    ]
    (tmp_path / "currency_details.csv").write_text("\n".join(currency_lines))
    (tmp_path / "batch=7").mkdir()
    (tmp_path / "batch=7" / "fraudsters.csv").write_text(f"USER_ID\r\n{UUID}\r\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        lines = read_delivered_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = make_landed_file(
        0, "currency_details", *currency_lines
    ) + make_landed_file(7, "fraudsters", "USER_ID", UUID)
    assert_same_rows(lines, [row.values() for row in expected])


def numbered(records):
    return zip(
        itertools.accumulate((record.count("\n") + 1 for record in records), initial=1),
        records,
    )


def test_multiline_records_stay_intact_around_unclosed_quotes(
    spark, tmp_path, either_size
):
    valid_records = [
        '1,"night\n\n""x""\nmarket"',
        '"two\nfields","with\nbreaks"',
        '2,"plain"',
        '3,"\nlate"',
        '"\n",4',
    ]
    records = ["a,b", *valid_records]
    for i, record in enumerate(valid_records):
        records += [
            f'{i},x,"cut',
            record,
            '5,x,"cut too',
            "6,good",
            '7,x,"and again',
            record,
        ]
    (tmp_path / "notes.csv").write_text("\n".join([*records, '8,"open', "9,good"]))
    actual_df = read_delivered_lines(spark, str(tmp_path)).select("line_no", "line")
    assert_same_rows(actual_df.collect(), numbered([*records, '8,"open', "9,good"]))


def test_oversized_record_is_quarantined_as_one_record(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(deliveries, "MAX_RECORD_LENGTH", 100)
    long_value = "\n".join(f"{i},inside" for i in range(20))
    (tmp_path / "notes.csv").write_text(
        f'n,text\n1,"cut\n2,"{long_value}"\n3,"two\nlines"'
    )
    validation = ValidationResult.of(
        read_delivered_lines(spark, str(tmp_path)),
        TableLayout("notes", (FieldSpec("n", "int"), FieldSpec("text"))),
    )
    assert validation.accepted.select("n", "text").collect() == [(3, "two\nlines")]
    assert sorted(validation.refused.select("line_no", "reason").collect()) == [
        (2, "*:malformed"),
        (3, "*:too_long"),
    ]


def test_types_are_inferred_from_all_well_formed_records(spark, tmp_path):
    lines = [
        *make_landed_file(
            1,
            "any",
            'n,"x,y",flag,none',
            "1,2,true,",
            '-3,2.5e3,FALSE,""',
            "too,short",
            '"open,1,1,1',
        ),
        *make_landed_file(2, "any", "n,m,k", "99999999999999999999,true,1.", "1,1,1"),
        *make_landed_file(3, "any", "alone"),
        *make_landed_file(4, "any", 'broken"header', "1"),
        *make_landed_file(5, "any", "lost header", "1")[1:],
    ]
    actual_df = loading.csv_infer_schema(
        spark, write_tables(tmp_path, csv_lines=lines)
    ).drop("table_name")
    expected = [
        (1, 1, "n", "bigint", 2, 0),
        (1, 2, "x,y", "double", 2, 0),
        (1, 3, "flag", "boolean", 2, 0),
        (1, 4, "none", "string", 0, 2),
        (2, 1, "n", "double", 2, 0),
        (2, 2, "m", "string", 2, 0),
        (2, 3, "k", "string", 2, 0),
        (3, 1, "alone", "string", 0, 0),
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_schema_inference_reads_timestamps_as_ntz(spark, tmp_path):
    (tmp_path / "any.csv").write_text(
        'n,at,text\n1,2024-03-10 02:30:00.000001," a,""b"""\n'
    )
    actual_df = read_with_inferred_schema(spark, str(tmp_path))
    assert actual_df.dtypes == [
        ("n", "int"),
        ("at", "timestamp_ntz"),
        ("text", "string"),
    ]
    assert actual_df.collect() == [(1, datetime(2024, 3, 10, 2, 30, 0, 1), ' a,"b"')]
