"""End-to-end pipeline from raw CSV files to user actions. Stages exchange data through the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from txnrisk.functions.risk import ALERT_THRESHOLD, LOCK_THRESHOLD
from txnrisk.models.boosting import NUM_TREES
from txnrisk.models.dataset import TrainingData
from txnrisk.models.fraud_model import FraudModel
from txnrisk.models.recipes import Trainer
from txnrisk.plans.features import (
    load_transactions_and_users,
    publish_features,
    read_features,
)
from txnrisk.plans.scoring import compute_patrol_actions
from txnrisk.plans.training import PRODUCTION_MODEL
from txnrisk.sources.deliveries import compute_delivery_digest
from txnrisk.sources.warehouse import VersionStore, Warehouse

log = logging.getLogger(__name__)

# Stages in execution order, each mapped to the table returned as its result.
STAGES = {
    "load": "transactions",
    "features": "training_data",
    "model": "training_data",
    "actions": "actions",
}


@dataclass(frozen=True)
class _PipelineRun:
    """A pipeline run with one method per stage. Each stage reads only what upstream stages have published."""

    data_dir: str
    warehouse: Warehouse
    trees: int
    partitions: int | None
    alert: float
    lock: float

    def _read(self, name: str) -> DataFrame:
        return self.warehouse.table(name).read()

    def settings(self) -> dict[str, dict]:
        """Return the inputs and parameters that each stage depends on, excluding upstream stages."""
        return {
            "load": compute_delivery_digest(self.warehouse.spark, self.data_dir),
            "features": {},
            "model": {"trees": self.trees, "partitions": self.partitions},
            "actions": {"alert": self.alert, "lock": self.lock},
        }

    def load(self) -> None:
        load_transactions_and_users(self.warehouse.spark, self.data_dir, self.warehouse)

    def features(self) -> None:
        publish_features(
            self._read("transactions"), self._read("users"), self.warehouse
        )

    def model(self) -> None:
        training_data = TrainingData.from_feature_table(*read_features(self.warehouse))
        Trainer(training_data, self.trees, self.partitions).calibrated_weighted().save(
            self.warehouse.versions(PRODUCTION_MODEL)
        )

    def actions(self) -> None:
        model = FraudModel.load(self.warehouse.versions(PRODUCTION_MODEL))
        actions = compute_patrol_actions(
            model, read_features(self.warehouse)[0], self.alert, self.lock
        )
        self.warehouse.publish(
            "actions",
            actions.select(
                "user_id", "is_fraudster", "txn_count", "max_score", "action"
            ),
        )


def find_stale_stages(
    progress: VersionStore, settings: Mapping[str, dict]
) -> list[str]:
    """Return the first stale stage and all stages downstream of it.

    A stage is stale unless its latest run finished with the current settings, after the preceding stage's latest run.
    """
    latest_versions = {
        version.label: version for version in reversed(list(progress.newest_first()))
    }
    stage_names, upstream_version = list(STAGES), 0
    for index, name in enumerate(stage_names):
        if (
            name not in latest_versions
            or latest_versions[name].number <= upstream_version
        ):
            return stage_names[index:]
        if progress.note(latest_versions[name]) != {
            "finished": True,
            "settings": settings[name],
        }:
            return stage_names[index:]
        upstream_version = latest_versions[name].number
    return []


def csv_to_actions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stages: Sequence[str] = (),
    trees: int = NUM_TREES,
    partitions: int | None = None,
    alert: float = ALERT_THRESHOLD,
    lock: float = LOCK_THRESHOLD,
) -> DataFrame:
    """Load the raw files, build features, train the production model and assign an action to each user.

    When rerun with the same ``out_dir``, the job resumes from the first stage that is incomplete or whose input
    files or parameters have changed. If ``stages`` is given, only those stages run, even if they are up to date,
    and the last one's table is returned.
    """
    if unknown := set(stages) - set(STAGES):
        raise ValueError(
            f"unknown stages {sorted(unknown)}; choose from {list(STAGES)}"
        )
    warehouse = Warehouse(spark, out_dir)
    run = _PipelineRun(data_dir, warehouse, trees, partitions, alert, lock)
    progress = warehouse.versions("progress")
    selected_stages = [name for name in STAGES if name in stages]
    settings = run.settings()
    for name in selected_stages or find_stale_stages(progress, settings):
        log.info("Running the stage %s", name)
        # Invalidate any earlier success first, since a stage that fails partway may have overwritten outputs.
        progress.record(name, {"finished": False})
        getattr(run, name)()
        progress.record(name, {"finished": True, "settings": settings[name]})
    return warehouse.table(
        STAGES[selected_stages[-1] if selected_stages else "actions"]
    ).read()
