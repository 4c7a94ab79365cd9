"""One-hot encoding with the vocabulary stored as a DataFrame, so no category is dropped at any cardinality."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.features import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from txnrisk.operators.frames import create_literal_df, unpivot_columns
from txnrisk.operators.slicing import Slicing, skew_join, row_number_measure
from txnrisk.session import estimate_input_bytes
from txnrisk.sources.scratch import stage

LEVELS_SCHEMA = "column_index int, feature string, category string, row_count bigint"
# Above this vocabulary size, the join strategy is chosen per feature so that only high-cardinality features shuffle.
MAX_BROADCAST_BYTES = 4 * 2**20
# Optional struct column on encoded rows: the numeric feature values, then the vector index of each active indicator.
ENTRIES_COLUMN = "_entries"


def indicator_name(feature: Column, category: Column) -> Column:
    """Build an indicator name such as ``kyc=PASSED``, or ``kyc:null`` for missing and unseen values."""
    return F.concat(feature, F.coalesce(F.concat(F.lit("="), category), F.lit(":null")))


def get_vector_entries(encoded_df: DataFrame) -> Column:
    """Return ``ENTRIES_COLUMN`` if present, otherwise the feature vector's ``indices`` and ``values``.

    Dense vectors have no indices.
    """
    return (
        F.col(ENTRIES_COLUMN)
        if ENTRIES_COLUMN in encoded_df.columns
        else F.unwrap_udt("features")
    )


@dataclass(frozen=True)
class Vocabulary:
    """The one-hot indicator columns, ordered by feature, then by category in code point order with null last.

    ``levels`` has one row per indicator, and ``sizes`` maps each feature to its number of indicators.
    """

    levels: DataFrame
    sizes: dict[str, int]

    @classmethod
    def learn(cls, rows: DataFrame) -> Vocabulary:
        """Build the vocabulary by counting the levels of all categorical features in one pass over ``rows``."""
        unpivoted = unpivot_columns(
            {name: F.col(name).cast("string") for name in CATEGORICAL_COLUMNS},
            value="category",
        )
        null_levels = ({"feature": name, "uses": 0} for name in CATEGORICAL_COLUMNS)
        occurrences_df = create_literal_df(
            rows.sparkSession, null_levels, "feature string, category string, uses int"
        )
        occurrences_df = occurrences_df.union(rows.select(unpivoted, F.lit(1)))
        counts_df = stage(
            occurrences_df.groupBy("feature", "category").agg(
                F.sum("uses").alias("row_count")
            )
        )
        cardinalities = dict(counts_df.groupBy("feature").count().collect())
        sizes = {name: cardinalities[name] for name in CATEGORICAL_COLUMNS}

        counts_df = counts_df.withColumn("is_null", F.isnull("category"))
        numbered_df = Slicing.of(
            counts_df, ["feature"], ["is_null", "category"]
        ).measure(counts_df, place=row_number_measure())
        offset = F.map_from_arrays(
            F.lit(list(sizes)), F.lit(list(_get_feature_offsets(sizes).values()))
        )[F.col("feature")]
        column_index = (offset + F.col("place") - 1).cast("int").alias("column_index")
        return cls(
            stage(numbered_df.select(column_index, "feature", "category", "row_count")),
            sizes,
        )

    @property
    def width(self) -> int:
        return sum(self.sizes.values())

    def with_indexes(self, rows: DataFrame) -> DataFrame:
        """Add ``<feature>_index``, the index of the active indicator. Unseen values map to the null indicator."""
        can_broadcast = estimate_input_bytes(self.levels) <= MAX_BROADCAST_BYTES
        keyed_df = rows.selectExpr(
            "*", *(f"string({name}) AS _{name}" for name in self.sizes)
        )
        indexed_df = keyed_df = keyed_df if can_broadcast else stage(keyed_df)
        for name in self.sizes:
            lookup_df = self.levels.filter(f"feature = '{name}'")
            lookup_df = lookup_df.selectExpr(
                f"category AS _{name}", f"column_index AS {name}_index"
            )
            if can_broadcast:
                indexed_df = indexed_df.join(F.broadcast(lookup_df), f"_{name}", "left")
            else:
                indexed_df = skew_join(
                    indexed_df, stage(lookup_df), [f"_{name}"], sample_from=keyed_df
                )
        index_exprs = (
            f"coalesce({name}_index, {offset + self.sizes[name] - 1}) AS {name}_index"
            for name, offset in _get_feature_offsets(self.sizes).items()
        )
        return indexed_df.selectExpr(*rows.columns, *index_exprs)

    def with_vectors(self, rows: DataFrame) -> DataFrame:
        """Add ``features``, a sparse vector of the ``NUMERIC_COLUMNS`` followed by all indicators."""
        return self.with_entries(rows).drop(ENTRIES_COLUMN)

    def with_entries(self, rows: DataFrame) -> DataFrame:
        """Add ``features`` and ``ENTRIES_COLUMN``. Tree models read only the latter, which avoids vector assembly."""
        code_cols = [f"_{name}_code" for name in self.sizes]
        indicator_cols = [f"_{name}_indicators" for name in self.sizes]
        # Storing the cardinality in the column metadata lets the encoder fit without scanning the data.
        coded_df = self.with_indexes(rows).select(
            *rows.columns,
            *(
                F.expr(f"{name}_index - {offset}").alias(
                    code_col,
                    metadata={
                        "ml_attr": {"type": "nominal", "num_vals": self.sizes[name]}
                    },
                )
                for code_col, (name, offset) in zip(
                    code_cols, _get_feature_offsets(self.sizes).items()
                )
            ),
        )
        encoder = OneHotEncoder(
            inputCols=code_cols, outputCols=indicator_cols, dropLast=False
        ).fit(coded_df)
        assembler = VectorAssembler(
            inputCols=[
                *(f"_{name}_number" for name in NUMERIC_COLUMNS),
                *indicator_cols,
            ],
            outputCol="_all",
        )
        # Nulls remain after median imputation only if the column was entirely null.
        numeric_cols = {
            f"_{name}_number": F.expr(f"coalesce(double({name}), 0D)")
            for name in NUMERIC_COLUMNS
        }
        assembled_df = assembler.transform(
            encoder.transform(coded_df).withColumns(numeric_cols)
        )
        vector_metadata = {"ml_attr": {"num_attrs": len(NUMERIC_COLUMNS) + self.width}}
        active_indices = (
            F.col(code_col) + (len(NUMERIC_COLUMNS) + offset)
            for code_col, offset in zip(
                code_cols, _get_feature_offsets(self.sizes).values()
            )
        )
        entries = F.struct(
            *numeric_cols,
            *(
                index.alias(f"_{name}_place")
                for name, index in zip(self.sizes, active_indices)
            ),
        )
        return assembled_df.select(
            *rows.columns,
            F.col("_all").alias("features", metadata=vector_metadata),
            entries.alias(ENTRIES_COLUMN),
        )

    def input_names(self) -> DataFrame:
        """Return the feature name (``feature``) for each vector index (``input``)."""
        numeric_records = (
            {"input": index, "feature": name}
            for index, name in enumerate(NUMERIC_COLUMNS)
        )
        numeric_df = create_literal_df(
            self.levels.sparkSession, numeric_records, "input int, feature string"
        )
        name = indicator_name(F.col("feature"), F.col("category"))
        return numeric_df.union(
            self.levels.select(F.col("column_index") + len(NUMERIC_COLUMNS), name)
        )


def _get_feature_offsets(sizes: dict[str, int]) -> dict[str, int]:
    """Return the index of each feature's first indicator."""
    return dict(zip(sizes, accumulate(sizes.values(), initial=0)))
