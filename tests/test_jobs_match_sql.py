"""Compare every job that can be expressed in SQL against its DuckDB reference query."""

import pytest

from tests.support import data_folder
from txnrisk.plans import (
    features,
    steps,
)


def test_sort_history_orders_by_user_timestamp_and_id(spark):
    rows = steps.sort_history(spark, data_folder("sf0.01")).collect()
    sort_keys = [(row.user_id, row.created_date, row.id) for row in rows]
    assert sort_keys == sorted(sort_keys)
