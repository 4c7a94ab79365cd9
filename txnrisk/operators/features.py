"""Build the training table: cleaned transactions with history features, day offsets and imputed values."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.times import MICROS_PER_DAY, days_since, epoch_micros
from txnrisk.operators import cleaning, history
from txnrisk.operators.frames import unpivot_columns
from txnrisk.operators.quantiles import exact_quantiles

FEATURE_COLUMNS = (*cleaning.CLEAN_COLUMNS, *history.MEASURES)

# Model inputs: all feature columns except the two keys and the label.
CATEGORICAL_COLUMNS = (
    "currency",
    "transaction_state",
    "merchant_country",
    "entry_method",
    "type",
    "source",
    "phone_country",
    "terms_version",
    "country",
    "kyc",
)
NUMERIC_COLUMNS = tuple(
    name
    for name in FEATURE_COLUMNS
    if name not in (*CATEGORICAL_COLUMNS, "id", "user_id", "is_fraudster")
)

DATE_COLUMNS = ("transaction_date", "account_created_date")
MEDIAN_IMPUTED_COLUMNS = (
    "has_email",
    "account_created_date",
    "birth_year",
    "failed_sign_in_attempts",
)

# Placeholder for a null merchant country.
MISSING_COUNTRY = "0"


def fill_missing_country(df: DataFrame) -> DataFrame:
    return df.fillna(MISSING_COUNTRY, ["merchant_country"])


@dataclass(frozen=True)
class FeatureStatistics:
    """Fitted feature statistics, saved with the model so that scoring does not refit them.

    ``origins`` holds the earliest dates in epoch microseconds. All-null columns have no entry.
    """

    origins: dict[str, int]
    medians: dict[str, float]

    @classmethod
    def learn(cls, payments: DataFrame, accounts: DataFrame) -> FeatureStatistics:
        """Compute the date origins and exact medians over all transactions."""
        return cls.from_totals(history.compute_user_totals(payments), accounts)

    @classmethod
    def from_totals(
        cls, user_totals: DataFrame, accounts: DataFrame
    ) -> FeatureStatistics:
        """Compute the statistics from the output of ``history.compute_user_totals``.

        Every imputed column is a user attribute, so the medians are computed over users, weighted by
        transaction count. This avoids shuffling the transactions.
        """
        users = user_totals.join(accounts, "user_id")
        numeric_exprs = {
            name: (
                epoch_micros(F.col(name))
                if name in DATE_COLUMNS
                else F.col(name).cast("bigint")
            )
            for name in MEDIAN_IMPUTED_COLUMNS
        }
        min_date_df = user_totals.agg(
            F.lit(1), F.lit("transaction_date"), epoch_micros(F.min("first_date"))
        )
        values_df = users.select("rows", unpivot_columns(numeric_exprs)).union(
            min_date_df
        )
        origins, medians = {}, {}
        for row in exact_quantiles(
            values_df, ["feature"], {"median": 0.5}, weight="rows"
        ).collect():
            median = row.median
            if row.feature in DATE_COLUMNS:
                origins[row.feature] = row.min_value
                median = (median - row.min_value) / MICROS_PER_DAY
            if row.feature in MEDIAN_IMPUTED_COLUMNS:
                medians[row.feature] = median
        return cls(origins, medians)

    def to_day_offsets(self, df: DataFrame) -> DataFrame:
        """Convert both date columns to fractional days since their origins."""
        return df.withColumns(
            {
                name: days_since(F.col(name), self.origins.get(name))
                for name in DATE_COLUMNS
            }
        )

    def fill_numbers(self, df: DataFrame) -> DataFrame:
        """Impute null numeric user attributes with their medians. Dates must already be day offsets."""
        return df.withColumns(
            {
                name: F.coalesce(
                    F.col(name).cast("double"), F.lit(self.medians.get(name))
                )
                for name in MEDIAN_IMPUTED_COLUMNS
            }
        )


def compute_feature_columns(
    payments: DataFrame,
    accounts: DataFrame,
    statistics: FeatureStatistics,
    sliced: history.SlicedHistories | None = None,
) -> DataFrame:
    """Compute the feature columns using the given statistics. Other columns of both inputs pass through."""
    df = fill_missing_country(
        history.add_history_features(payments, accounts=accounts, sliced=sliced)
    )
    return statistics.fill_numbers(statistics.to_day_offsets(df))


def build_features(
    transactions: DataFrame,
    users: DataFrame,
    mask: bool = True,
    first_use_ranks: bool = False,
    statistics: FeatureStatistics | None = None,
) -> DataFrame:
    """Build the training table from the two raw tables, fitting statistics on them unless provided.

    With ``first_use_ranks``, each of the two distinct counts is replaced by the first-use rank of the row's value.
    """
    payments = cleaning.prepare_payments(transactions, mask)
    accounts = cleaning.prepare_accounts(users)
    features_df = compute_feature_columns(
        payments, accounts, statistics or FeatureStatistics.learn(payments, accounts)
    )
    if first_use_ranks:
        output_names = {
            column: name for name, column in history.DISTINCT_COUNTS.items()
        }
        ranked_df = history.add_first_use_ranks(
            payments, output_names, filled=list(output_names)
        )
        ranks_df = ranked_df.selectExpr(
            "id", *(f"{name}_filled AS {name}" for name in output_names.values())
        )
        features_df = features_df.drop(*output_names.values()).join(ranks_df, "id")
    return features_df.select(*FEATURE_COLUMNS)
