"""Streaming sources and exactly-once sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starmart.scratch import short_lived_intermediates
from starmart.session import prepare_session, session_settings
from starmart.sources.schemas import STAGING_SCHEMAS
from starmart.sources.store import MAX_FOLDERS, Transaction, Store

BatchHandler = Callable[[Transaction, DataFrame], object]


def read_file_stream(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream Parquet files from a directory using a staging table's schema."""
    return (
        spark.readStream.schema(STAGING_SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


@dataclass(frozen=True)
class Target:
    """A shared storage location for a stream's output and checkpoint.

    A job restarted on the same target resumes from its checkpoint. With a trigger ``interval``, such as
    ``"1 minute"``, the job keeps running; without one it processes the available data and stops. Aggregation
    state is small, so it uses ``state_partitions`` instead of the shuffle partition count tuned for sales rows.
    """

    location: str
    interval: str | None = None
    state_partitions: int = 8

    def append(self, table: str, stream_df: DataFrame) -> StreamingQuery:
        """Append a stream to a Parquet directory. Use :meth:`appended` to read the output."""
        return self._start(
            table,
            stream_df.writeStream.format("parquet").option(
                "path", f"{self.location}/{table}"
            ),
        )

    def appended(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(f"{self.location}/{table}")

    def upsert(
        self, table: str, aggregate_df: DataFrame, key_cols: Sequence[str]
    ) -> StreamingQuery:
        """Upsert a streaming aggregate into a table in the store at this location."""
        with session_settings(
            aggregate_df.sparkSession,
            {"spark.sql.shuffle.partitions": str(self.state_partitions)},
        ):
            return self.apply(
                table,
                aggregate_df,
                lambda txn, updates_df: txn.upsert(table, updates_df, key_cols),
            )

    def apply(
        self, name: str, stream_df: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Run ``handler`` in a transaction for each micro-batch, skipping batches that are already committed.

        Fragmented partitions are compacted in the same transaction.
        """
        store = Store(prepare_session(stream_df.sparkSession), self.location)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if store.has_applied(name, batch_id):
                if store.has_applied(name, batch_id + 1):
                    raise RuntimeError(
                        f"The checkpoint of {name} is older than the tables at {self.location}"
                    )
                # Spark commits a micro-batch's state only if its rows are consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            with short_lived_intermediates(), store.change(name, batch_id) as txn:
                handler(txn, batch_df)
                for table in list(txn):
                    txn.compact(table, MAX_FOLDERS)

        return self._start(
            name, stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
        )

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", f"{self.location}/_checkpoints/{name}")
            .start()
        )
