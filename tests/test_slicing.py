import random
import re
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_transaction, make_user, write_tables
from txnrisk.operators import cleaning, history
from txnrisk.operators.quantiles import exact_median, exact_quantiles
from txnrisk.operators.slicing import (
    MIN_ROWS_SETTING,
    Measure,
    Slicing,
    group_size_measure,
    skew_join,
    skew_join_distinct,
    row_number_measure,
)
from txnrisk.session import is_broadcastable
from txnrisk.sources.inputs import read_tables
from txnrisk.sources.scratch import stage


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows with two hot keys (one of them null), many small groups and nullable values."""
    rng = random.Random(1)
    keys = ["busy"] * 400 + [None] * 150 + [f"k{rng.randrange(80)}" for _ in range(450)]
    rng.shuffle(keys)
    return [
        (
            key,
            rng.randrange(30),
            row_id,
            rng.randrange(-50, 50) if rng.random() < 0.1 else None,
        )
        for row_id, key in enumerate(keys)
    ]


@pytest.fixture(scope="module")
def frame(spark, rows):
    return stage(
        spark.createDataFrame(rows, "key string, time int, id int, value bigint")
    )


def test_window_measures_match_python_reference(either_size, rows, frame):
    value = F.col("value")
    result = Slicing.of(frame, ["key"], ["time", "id"]).measure(
        frame,
        place=row_number_measure(),
        size=group_size_measure(),
        running=Measure("sum", value),
        highest_before=Measure("max", value, "before"),
        lowest_after=Measure("min", value, "after"),
        total=Measure("sum", value, "all"),
    )

    def aggregate(agg_fn, window_rows):
        values = [row[3] for row in window_rows if row[3] is not None]
        return agg_fn(values) if values else None

    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1:3]):
        groups[row[0]].append(row)
    expected = [
        (
            *row,
            i + 1,
            len(group),
            aggregate(sum, group[: i + 1]),
            aggregate(max, group[:i]),
            aggregate(min, group[i + 1 :]),
            total,
        )
        for group in groups.values()
        for total in [aggregate(sum, group)]
        for i, row in enumerate(group)
    ]
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, as_if_large, frame, how):
    dimension = spark.createDataFrame(
        [("busy", 1), ("k1", 2), ("unused", 3), (None, 4)], "key string, extra int"
    )
    assert_same_rows(
        skew_join(frame, dimension, ["key"], how).collect(),
        frame.join(dimension, "key", how).collect(),
    )


@pytest.mark.parametrize("copies", [3, 300])
def test_skew_join_distinct_deduplicates_and_preaggregates_heavy_duplicates(
    spark, as_if_large, copies
):
    facts = spark.range(600).selectExpr(
        "if(id < 400, 'busy', string(id)) AS key", f"greatest(id, {copies}) AS id"
    )
    dimension = spark.createDataFrame(
        [("busy", 1), ("500", 2)], "key string, extra int"
    )
    assert Slicing.of(facts, ["key"], ["id"]).has_piles == (copies == 300)
    joined = skew_join_distinct(facts, dimension, ["key"], spread_by=["id"])
    assert_same_rows(
        joined.collect(), facts.distinct().join(dimension, "key", "left").collect()
    )


def test_skewed_user_is_sliced_evenly_despite_identical_timestamps(spark, as_if_large):
    spark.conf.set(MIN_ROWS_SETTING, "1000")
    payments = spark.range(60_000).select(
        F.md5(F.col("id").cast("string")).alias("id"),
        F.expr("if(id % 3 = 0, 'busy', string(id % 1000)) AS user_id"),
        F.lit(datetime(2024, 3, 10, 1, 30, 0, 123456))
        .cast("timestamp_ntz")
        .alias("transaction_date"),
    )
    slicing = history.slice_histories(payments)
    slice_sizes = slicing.number(payments).groupBy(*slicing.keys).count().collect()
    assert max(row["count"] for row in slice_sizes) < 2000
    assert sum(row.user_id != "busy" for row in slice_sizes) == 1000


def test_windows_and_user_join_shuffle_transactions_once(spark, as_if_large, tmp_path):
    data_dir = write_tables(
        tmp_path,
        transactions=[make_transaction(f"t{n}", "a") for n in range(200)],
        users=[make_user("a")],
    )
    transactions, users = read_tables(spark, data_dir, "transactions", "users")
    result = history.add_history_features(
        cleaning.prepare_payments(transactions),
        accounts=cleaning.prepare_accounts(users),
    )
    plan = spark._jvm.PythonSQLUtils.explainString(
        result._jdf.queryExecution(), "formatted"
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert sum("transaction_state" in columns for columns in exchange_inputs) == 1
    assert "SinglePartition" not in plan and "Python" not in plan


def test_only_small_inputs_of_known_size_are_broadcastable(spark, frame):
    assert is_broadcastable(frame.join(frame, "id"))
    assert not is_broadcastable(
        spark.createDataFrame(spark.sparkContext.parallelize([(1,)]), "id int")
    )
    assert not is_broadcastable(spark.range(10**9))


def test_quantiles_match_numpy(either_size, rows, frame):
    fractions = {"low": 0.25, "middle": 0.5, "high": 0.75}
    values = frame.select(
        "key",
        F.col("id").cast("bigint").alias("value"),
        (F.col("time") + 1).alias("times"),
    )
    groups = defaultdict(list)
    for key, time, row_id, _ in rows:
        groups[key] += [row_id] * (time + 1)
    expected = [
        (
            key,
            len(group),
            min(group),
            *np.quantile(group, list(fractions.values())).tolist(),
            max(group),
        )
        for key, group in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(values, ["key"], fractions, "times").collect(), expected
    )


def test_median_averages_middle_values_and_ignores_nulls(spark):
    numbers = spark.sql(
        "SELECT * FROM VALUES (1), (2), (3), (10), (NULL) AS numbers(x)"
    )
    assert exact_median(numbers, "x") == 2.5
    assert exact_median(numbers.filter("x IS NULL"), "x") is None
