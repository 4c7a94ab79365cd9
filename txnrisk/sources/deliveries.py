"""Read delivered CSV files as numbered text lines so that each record can be validated independently."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.csv_text import split_fields
from txnrisk.operators.slicing import Measure, Slicing, skew_join
from txnrisk.sources import files
from txnrisk.sources.csv_files import add_row_numbers
from txnrisk.sources.inputs import read_table
from txnrisk.sources.scratch import stage, stage_if_large

_FILE_KEY = ("batch_id", "table_name")
_SPAN_KEY = (*_FILE_KEY, "span")
_COLUMNS = (*_FILE_KEY, "line_no", "line")
_BATCH_FOLDER_PATTERN = r"batch=(\d+)"
# Well above what any table layout allows. Multiline records longer than this are not reassembled.
MAX_RECORD_LENGTH = 1_000_000

_CSV_LINES_FILE = "csv_lines.parquet"
_CSV_LISTING_OPTIONS = {"pathGlobFilter": "*.csv", "recursiveFileLookup": True}


def _list_csv_paths(spark: SparkSession, data_dir: str) -> list[str]:
    """List the CSV files and batch folders in ``data_dir``, or return an empty list if it has ``csv_lines.parquet``."""
    names = files.list_names(spark, data_dir)
    if _CSV_LINES_FILE in names:
        return []
    paths = [
        f"{data_dir}/{name}"
        for name in names
        if name.endswith(".csv") or re.fullmatch(_BATCH_FOLDER_PATTERN, name)
    ]
    if not paths:
        raise FileNotFoundError(
            f"{data_dir} holds neither {_CSV_LINES_FILE} nor CSV files"
        )
    return paths


def compute_delivery_digest(spark: SparkSession, data_dir: str) -> dict:
    """Return the file count and a hash of the paths, sizes and modification times, without opening any file."""
    paths = _list_csv_paths(spark, data_dir)
    reader = spark.read.format("binaryFile")
    files_df = (
        reader.load(paths, **_CSV_LISTING_OPTIONS)
        if paths
        else reader.load(f"{data_dir}/{_CSV_LINES_FILE}")
    )
    digest_df = files_df.selectExpr(
        "count(*) AS files",
        "bit_xor(xxhash64(path, length, modificationTime)) AS listing",
    )
    return digest_df.first().asDict()


def read_delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered files in ``data_dir``, returning one row per record.

    The input is either a ``csv_lines`` table or raw files named ``<table>.csv`` (batch 0) and
    ``batch=<number>/<table>.csv``. A multiline record that exceeds ``MAX_RECORD_LENGTH`` gets a null
    ``line`` and is rejected downstream as too long.
    """
    if not (paths := _list_csv_paths(spark, data_dir)):
        return read_table(spark, data_dir, "csv_lines")
    raw_df = spark.read.text(paths, **_CSV_LISTING_OPTIONS)
    path_col = "_metadata.file_path"
    batch_id = F.regexp_extract(
        path_col, f"/{_BATCH_FOLDER_PATTERN}/[^/]*$", 1
    ).try_cast("bigint")
    lines = raw_df.select(
        F.coalesce(batch_id, F.lit(0)).alias("batch_id"),
        F.regexp_extract(path_col, r"([^/]*)\.csv$", 1).alias("table_name"),
        F.col("value").alias("line"),
    )
    return _merge_multiline_records(
        add_row_numbers(lines, "line_no", per_file=True).select(*_COLUMNS)
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble records that have line breaks in a quoted field, keeping each record's first line number.

    Every line with an odd quote count starts a candidate span that ends at the next such line. Only spans
    with valid quoting are merged, so an unbalanced quote invalidates only its own line.
    """
    lines = lines.withColumn(
        "odd", F.expr("""(length(line) - length(replace(line, '"'))) % 2""")
    )
    if lines.filter("odd = 1").isEmpty():
        return lines.select(*_COLUMNS)
    lines = stage(
        Slicing.of(lines, _FILE_KEY, ["line_no"]).measure(
            lines, odd_so_far=Measure("sum", F.col("odd"))
        )
    )
    # Span n runs from the n-th line with an odd quote count to the next, so each such line ends one span and starts another.
    span_lines = lines.selectExpr(
        "*", "explode(sequence(odd_so_far - odd, odd_so_far)) AS span"
    ).filter("span > 0")
    joined = stage(
        skew_join(
            span_lines,
            _filter_valid_record_spans(span_lines, lines),
            _SPAN_KEY,
            "inner",
            spread_by=["line_no"],
        )
    )

    within_limit = F.col("length") <= MAX_RECORD_LENGTH
    text = F.array_join(
        F.sort_array(F.collect_list(F.when(within_limit, F.struct("line_no", "line"))))[
            "line"
        ],
        "\n",
    )
    merged = joined.groupBy(*_SPAN_KEY, "length").agg(
        F.min("line_no").alias("line_no"), F.when(within_limit, text).alias("line")
    )
    single_lines = lines.join(joined, [*_FILE_KEY, "line_no"], "left_anti")
    return single_lines.select(*_COLUMNS).union(merged.select(*_COLUMNS))


def _filter_valid_record_spans(span_lines: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the spans that form valid records, with their ``length``.

    Spans are validated line by line, regardless of length. Consecutive valid spans overlap by one line. In that
    case, prefer the span whose field count matches the header, and break ties in favor of the earlier span.
    """
    is_first_line = F.expr("odd = 1 AND span = odd_so_far")
    is_last_line = F.expr("span < odd_so_far")
    balanced_line = F.concat_ws(
        "", F.when(~is_first_line, '"'), "line", F.when(~is_last_line, '"')
    )
    valid_spans = (
        span_lines.withColumn("commas", F.array_size(split_fields(balanced_line)) - 1)
        .groupBy(*_SPAN_KEY)
        .agg(
            (F.every(F.isnotnull("commas")) & F.some(is_last_line)).alias("is_proper"),
            (F.sum("commas") + 1).alias("fields"),
            (F.sum(F.length("line") + 1) - 1).alias("length"),
        )
        .filter("is_proper")
    )
    headers = lines.filter("line_no = 1").select(
        *_FILE_KEY, F.array_size(split_fields(F.col("line"))).alias("expected")
    )
    valid_spans = skew_join(
        stage(valid_spans), stage_if_large(headers), _FILE_KEY, spread_by=["span"]
    )
    matched = valid_spans.filter("fields <=> expected")
    mismatched = valid_spans.filter("NOT fields <=> expected")
    adjacent = matched.selectExpr(
        *_FILE_KEY, "explode(array(span - 1, span + 1)) AS span"
    )
    candidates = stage(
        matched.unionByName(
            mismatched.join(adjacent, list(_SPAN_KEY), "left_anti")
        ).select(*_SPAN_KEY, "length")
    )

    successors = candidates.selectExpr(
        *_FILE_KEY, "span + 1 AS span", "true AS follows"
    )
    run_start = Measure("max", F.when(F.isnull("follows"), F.col("span")))
    runs = Slicing.of(candidates, _FILE_KEY, ["span"]).measure(
        candidates.join(successors, list(_SPAN_KEY), "left"), run_start=run_start
    )
    return stage(runs.filter("(span - run_start) % 2 = 0").select(*_SPAN_KEY, "length"))
