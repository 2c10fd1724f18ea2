"""Session-level helpers: scratch folders for checkpoints and job output."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage (HDFS, S3, ...).
    Only when it is unset and Spark runs in local mode do we fall back to a
    fresh local folder, and record it in the session so later calls agree.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        sc = spark.sparkContext
        root = sc.getCheckpointDir() if sc.getCheckpointDir() else None
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is unset; point it at a shared folder"
            )
        root = tempfile.mkdtemp(prefix="sluice-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint root for one job run (not created yet)."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def filesystem(path: str) -> tuple:
    """``(pyarrow file system, path in it)`` for a local path or a URI such as ``hdfs://`` or ``s3://``."""
    from pyarrow import fs as pafs

    if "://" in path and not path.startswith("file:"):
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), os.path.abspath(path.replace("file://", "", 1).replace("file:", "", 1))


def path_exists(path: str) -> bool:
    """Whether a file or folder exists."""
    from pyarrow import fs as pafs

    files, inner = filesystem(path)
    return files.get_file_info(inner).type != pafs.FileType.NotFound


def child_names(path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    from pyarrow import fs as pafs

    files, inner = filesystem(path)
    return [info.base_name for info in files.get_file_info(pafs.FileSelector(inner, allow_not_found=True))]


def write_whole(path: str, text: str) -> None:
    """Write a small file under another name first, so that readers find it whole or not at all."""
    files, inner = filesystem(path)
    files.create_dir(os.path.dirname(inner), recursive=True)
    with files.open_output_stream(f"{inner}.part") as file:
        file.write(text.encode())
    files.move(f"{inner}.part", inner)


def read_whole(path: str) -> str | None:
    """Text of a small file, None if it does not exist."""
    files, inner = filesystem(path)
    try:
        with files.open_input_file(inner) as file:
            return file.read().decode()
    except FileNotFoundError:
        return None


def remove_folder(path: str) -> None:
    """Remove a folder, if it exists, that the caller made in this run."""
    files, inner = filesystem(path)
    if path_exists(path):
        files.delete_dir(inner)


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Plans that run Python on executors (pandas folds, keyed state, the custom
    source) pickle references to functions of this package, so workers must
    be able to import it.  When it is not installed there, a zip of it is
    distributed with ``SparkContext.addPyFile``; where it is installed, the
    zip holds the same code.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    target = os.path.join(tempfile.mkdtemp(prefix="sluice-pkg-"), "sluice.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(target)
    _SHIPPED.add(app)


def use_utc(spark: SparkSession) -> None:
    """Render timestamps in UTC; all bucketing here is epoch-based anyway."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


LISTING_TASKS_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def list_with_few_tasks(spark: SparkSession) -> None:
    """List folders with four tasks for each core, unless the session sets another number.

    By default Spark starts a task for every folder, up to 10,000.  A stream
    lists its input several times in each batch, so with thousands of folders
    it would spend most of its time on starting tasks.
    """
    if spark.conf.get(LISTING_TASKS_CONF, None) is None:
        spark.conf.set(LISTING_TASKS_CONF, str(4 * spark.sparkContext.defaultParallelism))


# Settings for large clusters: adaptive execution re-plans joins and partition
# counts from runtime sizes and splits skewed join partitions; state for
# streaming jobs lives in RocksDB (off-heap, spills to local disk, checkpointed
# incrementally through the changelog) instead of executor heap.
CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure_for_cluster(builder):
    """Apply :data:`CLUSTER_CONF` to a ``SparkSession.Builder`` (before ``getOrCreate``)."""
    for k, v in CLUSTER_CONF.items():
        builder = builder.config(k, v)
    return builder
