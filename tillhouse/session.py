"""Spark session setup, shared scratch storage and concurrent execution of independent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline
from pyspark.sql.types import StructType

from tillhouse.functions.literals import struct_array
from tillhouse.sources import files

Result = TypeVar("Result")

CONCURRENT_ACTIONS = 8

# A sales line takes about 10 bytes in Parquet and 20x that in a sort or hash table.
INPUT_BYTES_PER_PARTITION = 6 * 2**20
# A shuffle creates one block per map/reduce task pair, so cap the partition count and let
# partitions grow instead, up to a size that Spark can still handle by spilling.
MANY_PARTITIONS = 4000
LARGEST_PARTITION_BYTES = 128 * 2**20

# Performance defaults for this workload. None affects results; explicit settings take precedence.
TUNING = {
    # Parsing a compressed megabyte takes far longer than opening a file, so split small files too.
    "spark.sql.files.openCostInBytes": "512k",
    # The JVM interprets methods above this size instead of JIT-compiling them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Prefer shuffled hash join to sort-merge join when AQE finds the build-side partitions fit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Shuffle sizes are also measured compressed; the data expands about 10x in the reading task.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
}
_SCAN_PARTITIONS = "spark.sql.files.minPartitionNum"
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Unique run ID that isolates this process's scratch data from other processes.
_RUN = uuid.uuid4().hex[:12]
_own_scratch_roots: set[str] = set()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply ``TUNING`` and scale shuffle partitions to the cores, keeping explicit settings."""
    cores = spark.sparkContext.defaultParallelism
    num_partitions = cores if _is_local(spark) else max(200, 3 * cores)
    parallelism_conf = dict.fromkeys(
        (_SHUFFLE_PARTITIONS, _LISTING_TASKS), str(num_partitions)
    )
    for name, value in {**TUNING, **parallelism_conf}.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def scale_shuffle_partitions(
    rows: DataFrame, bytes_per_partition: int | None = None
) -> DataFrame:
    """Increase scan and shuffle partition counts if too low for the on-disk size of ``rows``.

    AQE coalesces small partitions but never splits aggregation partitions.
    Scans are split by count rather than size, since derived tables may compress better.
    """
    conf = rows.sparkSession.conf
    size_bytes = int(
        rows._jdf.queryExecution()
        .analyzed()
        .collectLeaves()
        .head()
        .stats()
        .sizeInBytes()
    )
    target_partitions = size_bytes // (bytes_per_partition or INPUT_BYTES_PER_PARTITION)
    num_partitions = max(
        min(target_partitions, MANY_PARTITIONS), size_bytes // LARGEST_PARTITION_BYTES
    )
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if num_partitions > int(conf.get(_SCAN_PARTITIONS, None) or cores):
        conf.set(_SCAN_PARTITIONS, num_partitions)
    if num_partitions > int(
        conf.get(_INITIAL_PARTITIONS, None) or conf.get(_SHUFFLE_PARTITIONS)
    ):
        conf.set(_INITIAL_PARTITIONS, num_partitions)
    return rows


def build_session(
    app_name: str = "tillhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Pass storage credentials and resource sizing in ``settings``."""
    startup_conf = {
        "spark.ui.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map={**startup_conf, **(settings or {})}
    )
    return tune_session((builder.master(master) if master else builder).getOrCreate())


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        checkpoint_dir = sc.getCheckpointDir()
    root = f"{checkpoint_dir.rstrip('/')}/tillhouse-{_RUN}"
    _own_scratch_roots.add(root)
    return root


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach."""
    return f"{_get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def get_scratch_schema_prefix() -> str:
    """Return a unique schema name prefix that avoids collisions with real schemas."""
    return f"scratch_{_RUN}_{uuid.uuid4().hex[:8]}_"


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directories and schemas. Call after consuming the results."""
    for (schema,) in spark.sql(f"SHOW SCHEMAS LIKE 'scratch_{_RUN}_*'").collect():
        spark.sql(f"DROP SCHEMA {schema} CASCADE")
    while _own_scratch_roots:
        files.remove_folder(spark, _own_scratch_roots.pop())


def materialize(
    rows: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to shared scratch storage as Parquet and read them back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size stats.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(**dfs: DataFrame) -> list[DataFrame]:
    """:func:`materialize` independent DataFrames concurrently, with each keyword as ``purpose``."""
    spark = next(iter(dfs.values())).sparkSession
    return run_together(
        spark, [partial(materialize, df, name) for name, df in dfs.items()]
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block; lost partitions are recomputed.

    Unlike :func:`materialize`, this leaves no files behind, which long-running streams require.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literals, so executors need no Python workers."""
    return spark.range(1, numPartitions=1).select(inline(struct_array(rows, schema)))


def run_together(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so small jobs do not leave the cluster idle.

    All actions run to completion; the first failure is raised afterwards.
    """
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
