"""Helpers for reading input tables as streams and running ``availableNow`` queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tidecheck.session import using_settings
from tidecheck.sources.folders import Folder
from tidecheck.sources.keyed_table import KeyedTable
from tidecheck.sources.tables import SCHEMAS, table_path

# Late rows must never be dropped, so state grows without bound. Keep it on disk with RocksDB
# unless the session overrides these settings.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream, using its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob so that the path can be either a single file or a directory.
    return reader.parquet(table_path(data_dir, f"{{{table_name}}}"))


def run_available_now(writer: DataStreamWriter, folder: Folder) -> None:
    """Process all available input, checkpointing offsets and state in the job's folder."""
    checkpoint_path = (folder / "progress").path
    settings = {
        name: folder.spark.conf.get(name, value)
        for name, value in STATE_STORE_CONF.items()
    }
    with using_settings(folder.spark, settings):
        writer.trigger(availableNow=True).start(
            checkpointLocation=checkpoint_path
        ).awaitTermination()


def for_each_batch(
    stream_df: DataFrame,
    folder: Folder,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Process all available micro-batches. A restart may replay the last one with the same ID."""
    run_available_now(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch), folder
    )


def upsert_aggregate(
    aggregate_df: DataFrame, folder: Folder, key_columns: list[str]
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into the folder's table, and return it."""
    table = KeyedTable(folder / "table", key_columns, aggregate_df.schema)
    for_each_batch(aggregate_df, folder, lambda updates_df, _: table.merge(updates_df))
    return table.read()
