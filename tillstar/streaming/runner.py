"""Read the till feed as a stream, and apply micro-batches to a warehouse exactly once."""

from __future__ import annotations

import threading
from collections.abc import Callable, Collection, Mapping
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import DataStreamWriter

from tillstar.errors import LoadConflictError, MissingTableError
from tillstar.functions.calendar import utc_date
from tillstar.operators.cleansing import typed
from tillstar.operators.joins import broadcast_if_small, lookup_join
from tillstar.schema import FEED_SCHEMA, FEED_TABLE
from tillstar.session import scratch_scope, stage
from tillstar.sources.files import Folder
from tillstar.sources.warehouse import WarehouseLoad, Warehouse

STREAMING_CONF = {
    # State grows with the number of messages, so keep it on disk and use changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs a lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Spark would otherwise launch one task per file in a batch just to get its size.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}

# On a local disk, Hadoop's FileContext API spawns several processes for every checkpoint file.
LOCAL_DISK_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

_conf_lock = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. Without an `interval`, such as "1 minute", the stream processes available data and stops."""

    interval: str | None = None
    files_per_batch: int = 10_000


CATCH_UP_TRIGGER = TriggerConfig()


def read_messages(
    spark: SparkSession, source: str, trigger_config: TriggerConfig, *columns: str
) -> DataFrame:
    """Read the feed in the `source` folder as a stream of `message_id`, `sent_at` and the typed `columns`.

    Messages are deduplicated by `message_id`. There is no watermark, so duplicates are detected however
    late they arrive, and late messages are never dropped.
    """
    folder = Folder(spark, source)
    if not folder.exists(f"{FEED_TABLE}.parquet"):
        raise MissingTableError(f"no table {FEED_TABLE} in {folder.uri}")
    # The braces make the path a glob, which can match either a single file or a folder of files.
    reader = spark.readStream.schema(FEED_SCHEMA).option(
        "maxFilesPerTrigger", trigger_config.files_per_batch
    )
    raw_messages = reader.parquet(folder / f"{{{FEED_TABLE}.parquet}}").select(
        "message_id", "sent_at", *columns
    )
    return typed(raw_messages, *raw_messages.columns).dropDuplicates(["message_id"])


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp as a string, the format used to partition streaming tables."""
    return utc_date(timestamp).cast("string")


def get_partition_values(df: DataFrame, partition_by: str) -> set[str]:
    """Return the distinct partition values (days or months) in `df`."""
    return set(df.agg(collect_set(partition_by)).first()[0])


def upsert(
    load: WarehouseLoad,
    table: str,
    updates: DataFrame,
    key_columns: Collection[str],
    partition_by: str,
) -> None:
    """Upsert `updates` into `table` on `key_columns`, rewriting only the affected partitions."""
    if not load.exists(table):
        load.replace(table, updates, partition_by)
        return
    affected_partitions = get_partition_values(updates, partition_by)
    existing = load.read(table).filter(col(partition_by).isin(affected_partitions))
    unchanged = lookup_join(
        existing,
        broadcast_if_small(updates.select(*key_columns), updates.count()),
        list(key_columns),
        "anti",
    )
    merged = unchanged.unionByName(updates.hint("rebalance", partition_by))
    load.replace_partitions(table, merged, partition_by, affected_partitions)


def _run_until_terminated(
    spark: SparkSession, writer: DataStreamWriter, settings: Mapping[str, str]
) -> None:
    """Run a query until it terminates, temporarily applying any `settings` not already set on the session."""
    with ExitStack() as cleanup:
        with _conf_lock:
            unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
            cleanup.callback(_unset_conf, spark, unset_keys)
            for key in unset_keys:
                spark.conf.set(key, settings[key])
            query = writer.start()
        cleanup.callback(query.stop)
        query.awaitTermination()


def _unset_conf(spark: SparkSession, settings: Collection[str]) -> None:
    with _conf_lock:
        for key in settings:
            spark.conf.unset(key)


def run_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    batch_handler: Callable[[WarehouseLoad, DataFrame], None],
    trigger_config: TriggerConfig,
    output_mode: str = "append",
) -> None:
    """Run `stream`, passing each micro-batch to `batch_handler` within one atomic load of `warehouse`.

    The load also records the batch ID, so a batch that Spark replays after a restart is skipped. Each
    batch is materialized once to a scratch table that `batch_handler` can read repeatedly. All of the
    batch's scratch tables are removed when it completes.
    """
    spark = stream.sparkSession
    progress_key = f"stream {name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark), warehouse.load() as load:
            # A replayed batch must still be computed, or the state store would miss its updates.
            staged_df = stage(batch_df)
            last_batch_id = warehouse.mark(progress_key)
            if last_batch_id is not None and batch_id < last_batch_id:
                raise LoadConflictError(
                    f"the checkpoint of {progress_key} is older than its tables"
                )
            if batch_id != last_batch_id:
                batch_handler(load, staged_df)
                load.mark(progress_key, batch_id)

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    settings = STREAMING_CONF | (
        LOCAL_DISK_CONF if warehouse.root.uri.startswith("file:") else {}
    )
    _run_until_terminated(
        spark,
        writer.option("checkpointLocation", warehouse.root / f"_streams/{name}"),
        settings,
    )
    if warehouse.mark(progress_key) is None:
        # No data has arrived yet. Process an empty batch to create the tables.
        process_batch(spark.createDataFrame([], stream.schema), -1)
