import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    count_scans,
    data_folder,
    executed_plans,
    query_pandas,
    write_table,
)
from txnrisk.models.dataset import ENCODED_SETS, EncodedSets
from txnrisk.operators import sampling as draws
from txnrisk.plans import sampling, steps, steps_sql
from txnrisk.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def data_dir():
    return data_folder("sf0.01")


@pytest.fixture(scope="module")
def labeled(data_dir):
    """Return labelled transactions indexed by id, with their percent ranks (0 to 1) by time and amount."""
    ranks = "percent_rank() OVER (ORDER BY created_date) AS time, percent_rank() OVER (ORDER BY amount_usd, id) AS size"
    query = (
        f"SELECT l.*, {ranks} FROM ({steps_sql.LABELS}) l JOIN transactions USING (id)"
    )
    return query_pandas(data_dir, query).set_index("id")


def assert_unbiased_by_time_and_amount(labeled, ids):
    standard_error = (12 * len(ids)) ** -0.5
    assert (
        abs(labeled.loc[ids, ["time", "size"]].mean() - 0.5) < 4 * standard_error
    ).all()


def test_holds_out_20_percent_per_user_and_writes_encoded_sets(
    spark, data_dir, labeled, tmp_path
):
    rows = (
        sampling.prepare_training(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index("id")
    )
    assert len(rows) == len(query_pandas(data_dir, "SELECT id FROM transactions"))
    assert rows.label.dropna().to_dict() == labeled.label.to_dict()
    for _, user_rows in rows.groupby("user_id"):
        row_count = len(user_rows)
        is_labeled = user_rows.label.notna().all()
        test_count = round(row_count / 5) if is_labeled else 0
        remaining_split = (
            "unlabeled" if not is_labeled else "dropped" if row_count == 1 else "train"
        )
        assert sorted(user_rows.split) == ["test"] * test_count + [remaining_split] * (
            row_count - test_count
        )
        assert set(user_rows.user_rows) == {row_count} and set(
            user_rows.user_test_rows
        ) == {test_count}
    assert_unbiased_by_time_and_amount(labeled, rows.index[rows.split == "test"])

    encoded_sets = EncodedSets.read(
        Warehouse(spark, str(tmp_path)).versions(ENCODED_SETS)
    )
    written = encoded_sets.features.collect()
    assert {row.id: row.split for row in written} == rows.split[
        rows.split != "dropped"
    ].to_dict()
    assert {row.features.size for row in written} == {
        12 + encoded_sets.encoder.vocabulary.levels.count()
    }

    standalone_split = (
        steps.stratified_split(spark, data_dir).toPandas().set_index("id")
    )
    assert (
        standalone_split.split.to_dict()
        == rows.split[rows.split.isin(["train", "test"])].to_dict()
    )


def test_prepare_training_scans_large_transactions_table_at_most_six_times(
    spark, as_if_large
):
    with executed_plans(spark) as plans:
        sampling.prepare_training(spark, data_folder("sf0.001")).collect()
    assert 3 <= count_scans(plans, "transactions") <= 6


def test_undersampling_balances_classes_and_shuffles(spark, data_dir, labeled):
    rows = sampling.undersample(spark, data_dir).toPandas().set_index("id")
    sample = rows[rows.kept]
    fraud_count = labeled.label.sum()
    assert rows.label.to_dict() == labeled.label.to_dict()
    assert sample.label.value_counts().to_dict() == {0: fraud_count, 1: fraud_count}
    assert set(rows.sample_size) == {2 * fraud_count}
    assert (
        sorted(rows.shuffle_position.dropna())
        == sorted(sample.shuffle_position)
        == list(range(1, 2 * fraud_count + 1))
    )
    assert abs(sample.label.corr(sample.shuffle_position)) < 0.15
    assert_unbiased_by_time_and_amount(labeled, sample.index[sample.label == 0])
    assert sorted(
        row.id for row in steps.union_all(spark, data_dir).collect()
    ) == sorted(sample.index)


@pytest.mark.parametrize(
    ("frauds", "normals"), [(0, 5), (5, 0), (7, 3), (4, 4), (1, 2), (20_001, 60_000)]
)
def test_undersampling_counts_are_exact_at_any_class_ratio(spark, frauds, normals):
    df = spark.range(frauds + normals).selectExpr(
        f"int(id < {frauds}) AS label", "string(id) AS id"
    )
    sample = draws.undersample_normal_rows(df)
    counts = (
        df.where(sample.contains)
        .agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0))
        .first()
    )
    assert tuple(counts) == (frauds, min(frauds, normals))
    assert sample.size == sum(counts)


def test_folds_are_balanced_within_each_class(spark, data_dir, labeled):
    rows = sampling.stratified_folds(spark, data_dir).toPandas().set_index("id")
    assert rows.label.to_dict() == labeled.label.to_dict()
    for _, group in rows.groupby("label"):
        assert set(group.class_rows) == {len(group)}
        for fold_col, num_folds in (("tuning_fold", 3), ("calibration_fold", 5)):
            sizes = group[fold_col].value_counts()
            assert (
                set(sizes.index) == set(range(num_folds))
                and sizes.max() - sizes.min() <= 1
            )
    assert_unbiased_by_time_and_amount(labeled, rows.index[rows.tuning_fold == 0])


def test_holds_out_20_percent_of_users_per_class(spark, data_dir):
    rows = sampling.user_holdout_split(spark, data_dir).toPandas()
    assert sorted(rows.id) == sorted(
        query_pandas(data_dir, steps_sql.TRAINABLE_TRANSACTIONS).id
    )
    users = rows.drop(columns="id").drop_duplicates()
    assert users.user_id.is_unique
    for _, group in users.groupby("label"):
        assert (
            {(group.split == "test").sum()}
            == set(group.class_test_users)
            == {round(len(group) / 5)}
        )


@pytest.mark.parametrize(
    "job",
    [
        steps.stratified_split,
        steps.seeded_shuffle,
        sampling.undersample,
        sampling.stratified_folds,
        sampling.user_holdout_split,
    ],
)
def test_sampling_depends_on_seed_but_not_row_order_or_query_plan(
    spark, tmp_path, request, job
):
    original_dir = data_folder("sf0.001")
    for name in ("transactions", "users"):
        table = pq.read_table(f"{original_dir}/{name}.parquet").sort_by(
            [("id", "descending")]
        )
        for part, batch in enumerate(table.to_batches(max_chunksize=len(table) // 3)):
            write_table(tmp_path, name, batch.to_pylist(), part)

    baseline = job(spark, original_dir).collect()
    assert set(job(spark, original_dir, seed=7).collect()) != set(baseline)
    request.getfixturevalue("as_if_large")
    assert_same_rows(job(spark, str(tmp_path)).collect(), baseline)
