"""Base class for streaming jobs, providing checkpointing and idempotent table writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from larder.sources import files
from larder.sources.keyed_table import KeyedTable
from larder.workspace import materialize, scratch_scope

_STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """A streaming job with an optional stateful step, whose micro-batches are written by ``write_batch``.

    Joins belong in ``write_batch``, where they can use size estimates, salting and AQE like any batch join.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or else process available data and stop.

        State is never evicted, because data may arrive arbitrarily late. It is therefore kept on disk
        in RocksDB, unless the session configures another state store provider.
        """
        if self.spark.conf.get(_STATE_STORE_CONF, None) is None:
            self.spark.conf.set(_STATE_STORE_CONF, _ROCKSDB_PROVIDER)
            self.spark.conf.set(
                "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
                True,
            )
            # Tracking the number of state rows costs a lookup before every write.
            self.spark.conf.set(
                "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", False
            )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.keep_state(stream)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        return (
            writer.option("checkpointLocation", self.path("progress"))
            .foreachBatch(self._run_batch)
            .start()
        )

    def keep_state(self, stream: DataFrame) -> DataFrame:
        """Apply the job's stateful transformation, backed by Spark's state store. Defaults to a no-op."""
        return stream

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent for a given ``batch_id``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far. Requires at least one completed micro-batch."""

    def path(self, name: str) -> str:
        """Return the path of one of the job's tables."""
        return files.join_path(self.folder, name)

    def batch_path(self, table: str, batch_id: int) -> str:
        """Return the partition path for one micro-batch of an append-only table."""
        return files.join_path(self.path(table), f"batch_id={batch_id}")

    def append(self, table: str, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to a table, overwriting any previous attempt at the same batch."""
        df.write.parquet(self.batch_path(table, batch_id), mode="overwrite")

    def appended(self, table: str) -> DataFrame:
        """Read all micro-batches of an append-only table."""
        return self.spark.read.parquet(self.path(table)).drop("batch_id")

    def upsert(self, table: str, df: DataFrame, keys: list[str]) -> None:
        """Put rows in place of those with the same keys, making the table with the first batch."""
        # Range partitioning reads its input twice, but a stateful step must run only once.
        df = materialize(df, "batch")
        if KeyedTable.exists(self.spark, self.path(table)):
            self.writable(table).replace(df)
        else:
            KeyedTable.create(df, self.path(table), keys)

    def keyed(self, table: str) -> KeyedTable:
        """Open one of the job's keyed tables."""
        return KeyedTable.open(self.spark, self.path(table))

    def writable(self, table: str) -> KeyedTable:
        """Open a keyed table for the next micro-batch, deleting superseded layers so they do not accumulate."""
        keyed_table = self.keyed(table)
        keyed_table.free_superseded()
        return keyed_table

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.write_batch(batch, batch_id)
