"""Read directories as streams and apply each micro-batch to a store exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from holdfast.functions.clock import MINUTE, to_micros
from holdfast.functions.exact import floor_div
from holdfast.sources.deliveries import (
    has_landing_table,
    with_file_and_split,
    number_lines,
)
from holdfast.sources.files import Files, literal_path
from holdfast.sources.schemas import LINES, Table
from holdfast.sources.scratch import scratch_scope
from holdfast.sources.store import Store, Transaction
from holdfast.sources.tables import Records, table_path
from holdfast.sources.totals import insert_if_absent

ARRIVAL_MINUTE = "arrival_minute"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings. By default, process all available input in one batch and stop.

    Set ``every`` to an interval such as ``"1 minute"`` to keep running and poll for new files.
    """

    files_per_batch: int | None = None
    every: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return spark.readStream.options(**options)

    def run(self, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        query = writer.trigger(**trigger).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


AVAILABLE_NOW = TriggerConfig()


def _stream_parquet(
    spark: SparkSession, path: str, schema: StructType, trigger: TriggerConfig
) -> DataFrame:
    # Streaming sources accept a directory or a glob but not a single file, so pass the path as a glob.
    return (
        trigger.reader(spark)
        .schema(schema)
        .parquet(f"{literal_path(path[:-1])}[{path[-1]}]")
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, trigger: TriggerConfig
) -> DataFrame:
    """Read an input table's Parquet files as a stream."""
    return _stream_parquet(
        spark, table_path(data_dir, table.name), table.schema, trigger
    )


def stream_deliveries(
    spark: SparkSession, data_dir: str, table: Table, trigger: TriggerConfig
) -> DataFrame:
    """Stream the lines of delivered CSV files. Pass each batch through ``with_line_numbers``."""
    name = table.deliveries_name
    if has_landing_table(spark, data_dir, name):
        return _stream_parquet(spark, table_path(data_dir, name), LINES, trigger)
    return with_file_and_split(trigger.reader(spark).text(f"{data_dir}/{name}"))


def with_line_numbers(spark: SparkSession, batch: DataFrame) -> DataFrame:
    """Add line numbers to a batch from ``stream_deliveries`` if it does not have them."""
    return batch if "line_no" in batch.columns else number_lines(spark, batch)


def run_stream(
    store: Store,
    name: str,
    source: DataFrame,
    apply_batch: Callable[[Transaction, DataFrame], object],
    trigger: TriggerConfig,
) -> None:
    """Apply each micro-batch of ``source`` in a transaction that also records the batch ID.

    Spark replays batches it has not marked complete, and the ID identifies those already applied.
    Apply projections and filters to ``source``, since only those are pushed down to the file scan.
    """
    batch_id_key = f"{name}_batch"
    checkpoint = f"{store.root}/_checkpoints/{name}"
    if batch_id_key in store.snapshot().notes and not Files(
        store.spark, store.root
    ).exists(checkpoint):
        raise RuntimeError(
            f"{checkpoint} is gone, so new batches would pass for applied ones"
        )

    def apply_once(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark), store.transaction() as tables:
            if batch_id > tables.notes.get(batch_id_key, -1):
                apply_batch(tables, batch)
                tables.notes[batch_id_key] = batch_id

    trigger.run(
        source.writeStream.foreachBatch(apply_once).option(
            "checkpointLocation", checkpoint
        )
    )


def insert_new_records(
    tables: Transaction, table_name: str, batch: Records, arrival_column: str
) -> Records:
    """Insert and return the records that are not already in ``table_name``.

    Duplicates share the same ``arrival_column`` value, and the table is partitioned by its minute.
    A batch therefore reads only the partitions for its own minutes, however far apart they are.
    """
    minute = floor_div(to_micros(arrival_column), MINUTE)
    deduplicated = batch.unique().withColumn(ARRIVAL_MINUTE, minute)
    inserted = insert_if_absent(
        tables, table_name, deduplicated, [batch.key], [ARRIVAL_MINUTE]
    )
    return Records(inserted, batch.key, has_copies=False)
