"""Validate raw CSV lines against their declared layouts and parse valid records into typed columns.

The input has one row per line: ``batch_id`` (higher is later), ``table_name``, ``line_no`` and ``line``.
Each file holds one batch of one table, and its first line is the header.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.csv_text import parse_value, split_fields
from txnrisk.operators.frames import union_all
from txnrisk.operators.slicing import skew_join
from txnrisk.sources.layouts import FieldSpec, TableLayout
from txnrisk.sources.scratch import stage, stage_if_large

FILE_KEY = ("batch_id", "table_name")
ARRIVAL_ORDER = ("batch_id", "line_no")
VALIDATION_COLUMNS = (
    "batch_id",
    "table_name",
    "line_no",
    "key_column",
    "key",
    "faults",
)


def _validate_field(
    field: FieldSpec, raw_value: Column, parsed_value: Column
) -> Column:
    """Return the field's violation as ``<column>:<fault>``, or null if the field is valid."""
    violation = F.when(
        F.isnull(raw_value), f"{field.name}:not_null" if field.required else None
    )
    if field.max_length is not None:
        violation = violation.when(
            F.length(raw_value) > field.max_length, f"{field.name}:too_long"
        )
    return (
        violation
        if field.kind == "string"
        else violation.when(F.isnull(parsed_value), f"{field.name}:bad_type")
    )


def validate_records(lines: DataFrame, layout: TableLayout) -> DataFrame:
    """Parse and validate one table's lines, adding the typed ``record``, its ``key`` as a string and ``faults``.

    ``faults`` is a comma-separated list of ``<column>:<fault>`` violations, or null for a valid record. Invalid
    quoting or a wrong field count yields only ``*:malformed``; a record too long to read yields ``*:too_long``.
    """
    fields = F.col("fields")
    raw_df = (
        lines.filter((F.col("table_name") == layout.name) & (F.col("line_no") > 1))
        .withColumn("fields", split_fields(F.col("line")))
        .select(
            *lines.columns,
            (F.array_size(fields) == len(layout.fields)).alias("well_formed"),
            *(
                F.get(fields, i).alias(f"text_{field.name}")
                for i, field in enumerate(layout.fields)
            ),
        )
    )
    raw_cols = {field: F.col(f"text_{field.name}") for field in layout.fields}
    parsed_df = raw_df.withColumns(
        {
            f"value_{field.name}": parse_value(raw_cols[field], field.kind)
            for field in raw_cols
        }
    )
    violations = F.concat_ws(
        ",",
        *(
            _validate_field(field, raw_cols[field], F.col(f"value_{field.name}"))
            for field in raw_cols
        ),
    )
    parse_error = F.when(F.isnull("line"), "*:too_long").otherwise("*:malformed")
    return parsed_df.select(
        *lines.columns,
        "well_formed",
        F.expr(
            f"struct({', '.join(f'value_{name} AS {name}' for name in layout.columns)}) AS record"
        ),
        F.lit(layout.key).cast("string").alias("key_column"),
        (F.col(f"value_{layout.key}") if layout.key else F.lit(None))
        .cast("string")
        .alias("key"),
        F.nullif(
            F.when(F.col("well_formed"), violations).otherwise(parse_error), F.lit("")
        ).alias("faults"),
    )


def flag_duplicate_keys(validated_df: DataFrame) -> DataFrame:
    """Flag each valid record as ``duplicate_key`` if an earlier valid record has the same key.

    Only keys are shuffled, and only duplicated keys are joined back. ``validated_df`` is read twice, so stage it first.
    """
    arrival_order = F.struct(*ARRIVAL_ORDER)
    is_valid = F.isnull("faults")
    duplicate_keys_df = (
        validated_df.filter(is_valid & F.isnotnull("key"))
        .groupBy("table_name", "key")
        .agg(F.min(arrival_order).alias("first_arrival"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined_df = skew_join(
        validated_df,
        stage_if_large(duplicate_keys_df),
        ["table_name", "key"],
        spread_by=ARRIVAL_ORDER,
    )
    duplicate_violation = F.when(
        arrival_order > F.col("first_arrival"),
        F.concat("key_column", F.lit(":duplicate_key")),
    )
    return joined_df.withColumn(
        "faults", F.coalesce("faults", duplicate_violation)
    ).select(*validated_df.columns)


@dataclass(frozen=True)
class ValidationResult:
    """Record-level validation results for one table. Every record is either accepted or rejected."""

    checked: DataFrame
    judged: DataFrame

    @classmethod
    def of(cls, lines: DataFrame, layout: TableLayout) -> ValidationResult:
        validated_df = stage(validate_records(lines, layout))
        return cls(validated_df, flag_duplicate_keys(validated_df))

    @property
    def accepted(self) -> DataFrame:
        """The first valid record for each key, with its typed columns, ``batch_id`` and ``line_no``."""
        return self.judged.filter("faults IS NULL").select("record.*", *ARRIVAL_ORDER)

    @property
    def refused(self) -> DataFrame:
        """The rejected raw lines, with their file key, line number and ``reason``."""
        return self.judged.filter("faults IS NOT NULL").selectExpr(
            *FILE_KEY, "line_no", "line", "faults AS reason"
        )

    def against(self, stored_keys: DataFrame) -> ValidationResult:
        """Also reject records whose key is already in ``stored_keys`` (``key``, ``stored_batch_id``).

        A record that an earlier run stored from the same batch is skipped: it is neither accepted nor rejected.
        """
        # The semi join looks up a small batch's keys in a large table without shuffling that table.
        existing_keys_df = stored_keys.join(
            self.checked.filter("faults IS NULL").select("key").distinct(),
            "key",
            "left_semi",
        )
        candidates_df = self.judged.filter("faults IS NULL").join(
            existing_keys_df.withColumn("is_stored", F.lit(True)), "key", "left"
        )
        conflict_violation = F.when(
            F.col("is_stored"), F.concat("key_column", F.lit(":already_stored"))
        )
        candidates_df = candidates_df.filter(
            "NOT batch_id <=> stored_batch_id"
        ).withColumn("faults", conflict_violation)
        result_df = candidates_df.select(*self.judged.columns).union(
            self.judged.filter("faults IS NOT NULL")
        )
        return ValidationResult(self.checked, stage(result_df))


def summarize_violations(lines: DataFrame, layouts: Sequence[TableLayout]) -> DataFrame:
    """Count the affected records and batches per table, column and violation type."""
    validated_df = stage(
        union_all(
            validate_records(lines, layout).select(*VALIDATION_COLUMNS)
            for layout in layouts
        )
    )
    violations_df = flag_duplicate_keys(validated_df).select(
        *FILE_KEY, F.explode(F.split("faults", ",")).alias("entry")
    )
    return violations_df.groupBy(
        "table_name",
        F.substring_index("entry", ":", 1).alias("column_name"),
        F.substring_index("entry", ":", -1).alias("fault"),
    ).agg(
        F.count("*").alias("violations"), F.count_distinct("batch_id").alias("batches")
    )


def validate_files(
    files: DataFrame, validated_df: DataFrame, stored_keys: DataFrame | None = None
) -> DataFrame:
    """Validate each file as a unit, returning its ``records``, ``bad_records`` and ``status``.

    The status is ``invalid`` if the file has an invalid record or a duplicate key. It is ``conflict`` if the file
    shares a key with an earlier file that is not invalid, or with a row of ``stored_keys`` (``table_name``,
    ``key``, ``stored_batch_id``) that did not come from the same batch. Otherwise it is ``loaded``.
    """
    file_stats_df = validated_df.groupBy(*FILE_KEY).agg(
        F.count("*").alias("records"),
        F.count("faults").alias("bad_records"),
        (F.count("key") - F.count_distinct("key")).alias("repeats"),
    )
    file_stats_df = files.join(file_stats_df, list(FILE_KEY), "left").fillna(0)
    file_stats_df = stage(
        file_stats_df.selectExpr(
            *FILE_KEY, "records", "bad_records", "bad_records + repeats > 0 AS invalid"
        )
    )

    valid_files_df = file_stats_df.filter("NOT invalid").select(*FILE_KEY)
    valid_records_df = skew_join(
        validated_df, valid_files_df, FILE_KEY, "left_semi", spread_by=["line_no"]
    )
    conflicts_df = (
        flag_duplicate_keys(valid_records_df)
        .filter("faults IS NOT NULL")
        .select(*FILE_KEY)
    )
    if stored_keys is not None:
        matched_df = valid_records_df.filter("key IS NOT NULL").join(
            stored_keys, ["table_name", "key"]
        )
        conflicts_df = conflicts_df.union(
            matched_df.filter("NOT batch_id <=> stored_batch_id").select(*FILE_KEY)
        )
    result_df = file_stats_df.join(
        conflicts_df.distinct().withColumn("conflict", F.lit(True)),
        list(FILE_KEY),
        "left",
    )
    status = (
        F.when(F.col("invalid"), "invalid")
        .when(F.col("conflict"), "conflict")
        .otherwise("loaded")
    )
    return result_df.select(*FILE_KEY, "records", "bad_records", status.alias("status"))
