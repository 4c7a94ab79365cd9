"""Point-in-time features over each user's transaction history.

A history is all of a user's transactions, in any state, ordered by time and then id. The operators expect
the output of ``cleaning.prepare_payments``. Long histories are sliced, so no task processes one in full.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.numbers import round_half_even
from txnrisk.functions.times import minutes_between
from txnrisk.operators.frames import unpivot_columns
from txnrisk.operators.quantiles import exact_median
from txnrisk.operators.slicing import (
    SLICE_COLUMN,
    Measure,
    Slicing,
    skew_join,
    row_number_measure,
)
from txnrisk.sources.scratch import stage, stage_if_large

HISTORY_ORDER = ("transaction_date", "id")

# Maps each running distinct count to its source column.
DISTINCT_COUNTS = {
    "currencies_used": "currency",
    "merch_countries_used": "merchant_country",
}
MEASURES = (
    *DISTINCT_COUNTS,
    "time_since_last_transaction",
    "txn_count",
    "rolling_avg",
    "rolling_sum",
)
HISTORY_COLUMNS = ("id", "user_id", "transaction_date", *MEASURES)

# Optional weight column: the number of transactions that each row represents.
WEIGHT_COLUMN = "transactions"


def _get_row_weight(payments: DataFrame) -> Column:
    return F.col(WEIGHT_COLUMN) if WEIGHT_COLUMN in payments.columns else F.lit(1)


def slice_histories(payments: DataFrame, size: int | None = None) -> Slicing:
    return Slicing.of(payments, ["user_id"], HISTORY_ORDER, rows=size)


class SlicedHistories(NamedTuple):
    """Payments with slice numbers, and per-slice aggregates (``digest``) if any history spans multiple slices."""

    slicing: Slicing
    rows: DataFrame
    digest: DataFrame | None

    @classmethod
    def of(
        cls,
        payments: DataFrame,
        measures: Sequence[str] = MEASURES,
        size: int | None = None,
    ) -> SlicedHistories:
        """Run the preliminary scans that the measures need. ``size`` is the payment row count, if already known."""
        slicing = slice_histories(payments, size)
        distinct_cols = [
            column for name, column in DISTINCT_COUNTS.items() if name in measures
        ]
        df, slice_totals = slicing.number(payments), None
        if slicing.has_cuts:
            slice_totals = stage(_aggregate_slices(df, slicing, distinct_cols))
            if distinct_cols:
                markers_df = _build_seen_value_markers(
                    slice_totals, slicing, distinct_cols
                )
                df, slice_totals = (
                    base_df.unionByName(markers_df, allowMissingColumns=True)
                    for base_df in (df, slice_totals)
                )
        return cls(slicing, df, slice_totals)


def add_history_features(
    payments: DataFrame,
    measures: Sequence[str] = MEASURES,
    accounts: DataFrame | None = None,
    sliced: SlicedHistories | None = None,
) -> DataFrame:
    """Add the requested ``MEASURES``, each computed over the history up to and including the current row.

    ``accounts``, with one row per ``user_id``, is left-joined in the same shuffle. Pass ``sliced`` if these
    payments have already been sliced for these measures.
    """
    if unknown := set(measures) - set(MEASURES):
        raise ValueError(
            f"unknown history measures {sorted(unknown)}; choose from {MEASURES}"
        )
    slicing, df, slice_totals = sliced or SlicedHistories.of(payments, measures)
    distinct_counts = {
        name: column for name, column in DISTINCT_COUNTS.items() if name in measures
    }
    df = slicing.measure(
        df,
        accounts,
        slice_totals,
        txn_count=Measure(
            "sum",
            F.when(F.isnotnull("id"), _get_row_weight(payments)),
            slice_value=F.col(WEIGHT_COLUMN),
        ),
        rolling_sum=Measure("sum", F.col("amount_usd")),
        _previous_date=Measure("max", F.col("transaction_date"), "before"),
        **{
            name: _running_distinct_count(slicing, column)
            for name, column in distinct_counts.items()
        },
    )
    minutes_since_previous = minutes_between(
        F.col("_previous_date"), F.col("transaction_date")
    )
    df = df.filter("id IS NOT NULL").withColumns(
        {
            "time_since_last_transaction": F.coalesce(minutes_since_previous, F.lit(0)),
            "rolling_avg": round_half_even(
                F.col("rolling_sum") / F.col("txn_count"), 2
            ),
        }
    )
    account_cols = (
        []
        if accounts is None
        else [name for name in accounts.columns if name != "user_id"]
    )
    return df.select(*payments.columns, *account_cols, *measures)


def _aggregate_slices(
    sliced_df: DataFrame, slicing: Slicing, columns: Sequence[str]
) -> DataFrame:
    """Aggregate multi-slice histories by slice and ``columns``. This is all the state that other slices need."""
    grouped = sliced_df.filter(slicing.is_cut).groupBy(*slicing.keys, *columns)
    return grouped.agg(
        F.sum(_get_row_weight(sliced_df)).alias(WEIGHT_COLUMN),
        F.sum("amount_usd").alias("amount_usd"),
        F.max("transaction_date").alias("transaction_date"),
    )


def _build_seen_value_markers(
    slice_totals: DataFrame, slicing: Slicing, columns: Sequence[str]
) -> DataFrame:
    """Build marker rows that record which values in each slice already occurred in an earlier slice.

    There is one marker per slice and value. Its timestamp and id are null, so it sorts before the transactions.
    For a value already seen, the marker holds the value, so no transaction in the slice counts as its first use.
    For a new value, ``_new_in`` holds the column name, so that later slices can count it.
    """
    unpivot_expr = unpivot_columns({name: F.col(name) for name in columns})
    slice_values_df = (
        slice_totals.select(*slicing.keys, unpivot_expr)
        .filter("value IS NOT NULL")
        .distinct()
    )
    is_new = F.col(SLICE_COLUMN) == F.min(SLICE_COLUMN).over(
        Window.partitionBy("user_id", "feature", "value")
    )
    return slice_values_df.withColumn("is_new", is_new).selectExpr(
        *slicing.keys,
        *(
            f"if(feature = '{name}' AND NOT is_new, value, NULL) AS {name}"
            for name in columns
        ),
        "if(is_new, feature, NULL) AS _new_in",
    )


def _running_distinct_count(slicing: Slicing, column: str) -> Measure:
    """Count distinct values by summing first-use flags. Unlike a running set, this uses constant memory."""
    is_first_use = (
        F.isnotnull("id")
        & F.isnotnull(column)
        & (F.row_number().over(slicing.window(column)) == 1)
    )
    return Measure(
        "sum",
        is_first_use.cast("int"),
        slice_value=(F.col("_new_in") == column).cast("int"),
    )


def get_first_uses(payments: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the first use and use count per user, column (``feature``) and non-null value (``category``)."""
    unpivot_expr = unpivot_columns(
        {name: F.col(name) for name in columns}, value="category"
    )
    return (
        payments.select("user_id", *HISTORY_ORDER, unpivot_expr)
        .filter("category IS NOT NULL")
        .groupBy("user_id", "feature", "category")
        .agg(F.min(F.struct(*HISTORY_ORDER)).alias("first"), F.count("*").alias("uses"))
        .selectExpr(
            "user_id",
            "feature",
            "category",
            "first.id AS first_id",
            "first.transaction_date AS first_date",
            "uses",
        )
    )


def rank_first_uses(payments: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``get_first_uses`` plus an ``ordinal`` that ranks values by first use within each user and column."""
    first_uses_df = stage_if_large(get_first_uses(payments, columns))
    slicing = Slicing.of(
        first_uses_df, ["user_id", "feature"], ["first_date", "first_id"]
    )
    ranked_df = slicing.measure(first_uses_df, ordinal=row_number_measure())
    return ranked_df.select(
        "user_id", "feature", "category", "ordinal", "first_id", "first_date", "uses"
    )


def join_first_use_measure(
    payments: DataFrame,
    first_uses_df: DataFrame,
    measure: str,
    output_names: dict[str, str],
) -> DataFrame:
    """Join a measure from ``first_uses_df`` to the transactions, as ``output_names[column]`` for each column.

    Null values never match, so their measure is null.
    """
    df = payments
    for column, name in output_names.items():
        lookup_df = first_uses_df.filter(F.col("feature") == column)
        lookup_df = lookup_df.select(
            "user_id", F.col("category").alias(column), F.col(measure).alias(name)
        )
        df = skew_join(df, lookup_df, ["user_id", column], sample_from=payments)
    return df


def add_first_use_ranks(
    payments: DataFrame, output_names: dict[str, str], filled: Sequence[str] = ()
) -> DataFrame:
    """Add the first-use rank of each row's value as ``output_names[column]``: A, B, A gives 1, 2, 1.

    Null values have no rank. For the columns in ``filled``, ``<name>_filled`` imputes the median rank.
    """
    ranks_df = stage(
        rank_first_uses(payments, list(output_names)).drop("first_id", "first_date")
    )
    df = join_first_use_measure(payments, ranks_df, "ordinal", output_names)
    for column in filled:
        median = exact_median(
            ranks_df.filter(F.col("feature") == column), "ordinal", weight="uses"
        )
        rank = F.col(output_names[column]).cast("double")
        df = df.withColumn(
            f"{output_names[column]}_filled", F.coalesce(rank, F.lit(median))
        )
    return df


def compare_with_previous(
    payments: DataFrame, output_names: dict[str, str]
) -> DataFrame:
    """Add ``previous_id`` and, as ``output_names[column]``, a flag for null-safe equality with the previous row."""
    previous_row = Measure("max", F.struct(*HISTORY_ORDER, *output_names), "before")
    df = slice_histories(payments).measure(payments, _previous=previous_row)
    flags = {
        name: F.col("_previous").isNotNull()
        & F.col(column).eqNullSafe(F.col("_previous")[column])
        for column, name in output_names.items()
    }
    return df.withColumns({"previous_id": F.col("_previous.id"), **flags}).drop(
        "_previous"
    )


def add_next_matching_payment(
    payments: DataFrame, condition: Column, accounts: DataFrame | None = None
) -> DataFrame:
    """Add the id and amount of the user's next payment that matches ``condition``, and the minutes until it."""
    next_match = Measure(
        "min", F.when(condition, F.struct(*HISTORY_ORDER, "amount_usd")), "after"
    )
    df = slice_histories(payments).measure(payments, accounts, _next=next_match)
    return df.withColumns(
        {
            "next_id": F.col("_next.id"),
            "next_amount_usd": F.col("_next.amount_usd"),
            "minutes_to_next": minutes_between(
                F.col("transaction_date"), F.col("_next.transaction_date")
            ),
        }
    ).drop("_next")


def compute_user_totals(payments: DataFrame) -> DataFrame:
    """Compute each user's row count (``rows``) and ``first_date`` once, for reuse by downstream steps."""
    user_totals = payments.groupBy("user_id").agg(
        F.count("*").alias("rows"), F.min("transaction_date").alias("first_date")
    )
    return stage_if_large(user_totals)


def aggregate_user_activity(payments: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Aggregate each user's full history into one row, including any ``extra_aggs``.

    Partial aggregation shrinks long histories before the shuffle, and unused columns are pruned.
    """
    return payments.groupBy("user_id").agg(
        F.sum(_get_row_weight(payments)).alias("txn_count"),
        F.sum("amount_usd").alias("total_usd"),
        *(
            F.count_distinct(column).alias(name)
            for name, column in DISTINCT_COUNTS.items()
        ),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
