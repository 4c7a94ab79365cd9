"""Corpus test helpers: synthetic text generators, DataFrame builders, and brute-force reference implementations."""

from __future__ import annotations

import json
import random
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

DOCUMENT_SCHEMA = "doc_id bigint, text string"


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Build a DataFrame in the JVM, so any Python node in the query plan comes from the operator under test."""
    struct = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(struct.names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct)))
    )


def random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(count)]


def brute_force_components(
    items: Sequence, is_linked: Callable[[object, object], bool]
) -> list[int]:
    """Label each item with the lowest index in its connected component, using all-pairs comparison."""
    labels = list(range(len(items)))
    for a, b in combinations(range(len(items)), 2):
        if labels[a] != labels[b] and is_linked(items[a], items[b]):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def edit_distance(source: str, target: str) -> int:
    prev_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        row = [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
        prev_row = row
    return prev_row[-1]


def apply_random_edits(
    rng: random.Random, text: str, num_edits: int, alphabet: str
) -> str:
    """Apply ``num_edits`` random insertions, deletions, or substitutions to ``text``."""
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        num_inserted, num_deleted = rng.choice([(1, 0), (0, 1), (1, 1)])
        text = (
            text[:pos] + rng.choice(alphabet) * num_inserted + text[pos + num_deleted :]
        )
    return text


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "Arrow"))
