"""Spark session setup, shared scratch storage and concurrent job submission."""

import os
import pickle
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Some streams accept arbitrarily late data, so their state must be able to grow beyond the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Over TCP, a delayed ACK can stall a small message to a Python worker for 40 ms. This only matters for short tasks.
LOCAL_SETTINGS = (
    {"spark.python.unix.domain.socket.enabled": "true"} if os.name == "posix" else {}
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    conf = (
        RECOMMENDED_SETTINGS
        | (LOCAL_SETTINGS if _is_local_master(master or "") else {})
        | dict(settings or {})
    )
    builder = SparkSession.builder.appName("tallyfield").config(map=conf)
    return (builder.master(master) if master else builder).getOrCreate()


def _is_local_master(master: str) -> bool:
    return master.split("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as the cluster names it in ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_checkpoint_dir
    if folder is None:
        if not _is_local_master(sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tallyfield-")
    if current_checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for job output when the caller specifies no target."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so the result is reusable and survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def repartition_across_tasks(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``rows`` by ``keys`` at full parallelism before a compute-heavy step on a small input.

    Adaptive query execution sizes partitions by bytes and would otherwise coalesce them into too few tasks.
    """
    sc = rows.sparkSession.sparkContext
    shuffle_partitions = rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return rows.repartition(
        (
            sc.defaultParallelism
            if _is_local_master(sc.master)
            else int(shuffle_partitions)
        ),
        *keys,
    )


class _PickledPayload(bytes):
    """Pickled bytes that deserialize directly to the wrapped object when unpickled."""

    def __reduce__(self) -> tuple:
        return pickle.loads, (bytes(self),)


def broadcast_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object along with its code using cloudpickle, so executors do not need this library installed."""
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(value)))


def concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs in a thread pool and return their results in submission order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
