"""Start, resume and replay streaming jobs."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from healthspark.schemas import Table
from healthspark.session import get_unset_defaults, run_concurrently, settings
from healthspark.sources.filesystem import Folder
from healthspark.sources.store import TableStore
from healthspark.sources.tables import TableSource

Sinks = dict[str, DataStreamWriter]

# Late data is always accepted, so state is never evicted. RocksDB keeps it on disk, off the heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job: its input tables and a function that builds sinks from a store and streams.

    Spark retries interrupted micro-batches, so every sink must be idempotent. ``partitions`` is
    the number of state store partitions. It is fixed at the first start and defaults to the
    session's number of shuffle partitions.
    """

    inputs: tuple[Table, ...]
    sinks: Callable[..., Sinks]
    partitions: int | None = None

    def start(
        self, landing_dir: str, store: TableStore, **trigger_options
    ) -> list[StreamingQuery]:
        """Start streaming the Parquet files that arrive under ``<landing_dir>/<table>/``.

        Checkpoints are saved in the store, and a restarted job resumes from them.
        ``trigger_options`` are passed to ``DataStreamWriter.trigger``.
        """
        folder = Folder(store.spark, landing_dir)
        streams = [
            store.spark.readStream.schema(table.schema).parquet(
                folder.make(table.name), recursiveFileLookup=True
            )
            for table in self.inputs
        ]
        checkpoint_root = f"{store.location}/_progress"
        conf_overrides = get_unset_defaults(store.spark, STATE_STORE_CONF)
        if self.partitions:
            conf_overrides["spark.sql.shuffle.partitions"] = str(self.partitions)
        with settings(store.spark, conf_overrides):
            return [
                sink.trigger(**trigger_options).start(
                    checkpointLocation=f"{checkpoint_root}/{name}"
                )
                for name, sink in self.sinks(store, *streams).items()
            ]

    def catch_up(self, landing_dir: str, store: TableStore) -> None:
        """Process all files that arrived since the last checkpoint, then stop."""
        queries = self.start(landing_dir, store, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


def replay(
    job: StreamJob,
    history: TableSource,
    landing_dir: str,
    store: TableStore,
    waves: int = 3,
) -> None:
    """Backfill a job's tables before it goes live by replaying historical data in arrival order.

    The history is split into ``waves`` batches of roughly equal size. The job stops after each
    one and resumes from its checkpoint for the next.
    """
    folder = Folder(store.spark, landing_dir)
    replay_id = f"replay-{uuid.uuid4().hex}"

    def stage_table(table: Table) -> None:
        df = _with_replay_wave(history.read(table.name), waves)
        df.write.partitionBy("wave").parquet(
            f"{folder.location}/{replay_id}/{table.name}"
        )
        folder.make(table.name)

    run_concurrently(store.spark, (partial(stage_table, table) for table in job.inputs))
    for wave in range(waves):
        for table in job.inputs:
            staged_path = f"{replay_id}/{table.name}/wave={wave}"
            if folder.exists(staged_path):
                folder.move(staged_path, f"{table.name}/{replay_id}-{wave}")
        job.catch_up(landing_dir, store)


def _with_replay_wave(df: DataFrame, waves: int) -> DataFrame:
    arrival_time = F.col(
        "received_at" if "received_at" in df.columns else "modified_at"
    )
    quantiles = [wave / waves for wave in range(waves)]
    boundaries = df.agg(F.percentile_approx(arrival_time, quantiles, 100)).scalar()
    past_boundary_flags = (
        (arrival_time > boundaries[wave]).cast("int") for wave in range(1, waves)
    )
    return df.withColumn("wave", sum(past_boundary_flags, F.lit(0)))
