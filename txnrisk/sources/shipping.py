"""Distribute this package's Python code to the executors."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from txnrisk.sources import files
from txnrisk.sources.scratch import get_application_folder

_shipped_application_ids: set[str] = set()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package source and distribute it with ``addPyFile``, so executors do not need it installed."""
    app_id = spark.sparkContext.applicationId
    package_dir = Path(__file__).parents[1]
    with _lock:
        if app_id in _shipped_application_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        zip_path = (
            f"{get_application_folder(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
        )
        files.write_bytes_atomically(spark, zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, zip_path))
        _shipped_application_ids.add(app_id)
