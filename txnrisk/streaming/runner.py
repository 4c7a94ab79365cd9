"""Run streaming queries that write to the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from txnrisk.sources.inputs import read_stream
from txnrisk.sources.scratch import scratch_scope
from txnrisk.sources.warehouse import Warehouse

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_POLL_SECONDS = 5


@contextmanager
def _default_to_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB unless a provider is configured. State is unbounded without a watermark, so keep it on disk."""
    use_default = spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None
    if use_default:
        spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if use_default:
            spark.conf.unset(_STATE_STORE_PROVIDER_KEY)


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a stream.

    By default, the stream processes all available files and stops. If ``every`` is set to a trigger interval,
    such as ``"1 minute"``, it polls for new files until it is stopped.
    """

    files_per_batch: int | None = None
    every: str | None = None

    def read(self, spark: SparkSession, data_dir: str, name: str) -> DataFrame:
        return read_stream(spark, data_dir, name, self.files_per_batch)

    def run(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, int], object],
        warehouse: Warehouse,
        name: str,
    ) -> None:
        """Pass each micro-batch's new and updated rows to ``write_batch``.

        The checkpoint is stored as ``<name>_checkpoint`` next to the output tables; to start from scratch, use a
        new warehouse. After a restart, the last micro-batch may be replayed with the same batch ID, so
        ``write_batch`` must be idempotent.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(warehouse.spark):
                write_batch(batch_df, batch_id)

        self._follow(
            {name: stream.writeStream.outputMode("update").foreachBatch(process_batch)},
            warehouse,
        )

    def append(
        self, streams: Mapping[str, DataFrame], warehouse: Warehouse
    ) -> dict[str, DataFrame]:
        """Write each stream exactly once to its named Parquet folder, and return the outputs after termination."""
        writers = {
            name: stream.writeStream.format("parquet")
            for name, stream in streams.items()
        }
        self._follow(
            {
                name: writer.option("path", warehouse.path(name))
                for name, writer in writers.items()
            },
            warehouse,
        )
        reader = warehouse.spark.read
        return {
            name: reader.schema(stream.schema).parquet(warehouse.path(name))
            for name, stream in streams.items()
        }

    def _follow(
        self, writers: Mapping[str, DataStreamWriter], warehouse: Warehouse
    ) -> None:
        """Run the queries concurrently until all terminate or one fails."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        with ExitStack() as stack:
            queries = []
            with _default_to_rocksdb_state_store(warehouse.spark):
                for name, writer in writers.items():
                    query = writer.trigger(**trigger).start(
                        checkpointLocation=warehouse.path(f"{name}_checkpoint")
                    )
                    stack.callback(query.stop)
                    queries.append(query)
            while queries:
                queries = [
                    query
                    for query in queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]

    def maintain(
        self,
        stream: DataFrame,
        warehouse: Warehouse,
        name: str,
        key: Sequence[str],
        delete_where: Column | None = None,
    ) -> DataFrame:
        """Upsert a streaming aggregation into the table ``name``, and return the table after termination."""
        table = warehouse.table(name, key).create(stream.schema)
        self.run(
            stream,
            lambda batch_df, _: table.upsert(batch_df, delete_where),
            warehouse,
            name,
        )
        return table.read()
