"""Session settings and shared storage locations."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for text output, adaptive
# execution for runtime re-planning (partition coalescing, skew-join
# splitting, broadcast conversion from measured sizes) and Arrow for the
# few Python operators.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "eventlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, staged outputs and lineage cuts live there so
    that every executor can reach them.  When the setting is absent the
    session must be a local one (tests, notebooks); a fresh temporary folder
    is then created and registered as the checkpoint directory.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running on a cluster")
    folder = tempfile.mkdtemp(prefix="eventlens-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique path under the shared folder for one run's files."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{purpose}-{uuid.uuid4().hex}"


def to_local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local helpers can open the path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Operators that run Python on executors (Arrow-batched maps, pandas
    aggregates, per-partition writers) pickle references to functions of this
    package.  The package is zipped in memory once per application, written
    to the shared folder through Hadoop's file system API, and added with
    ``addPyFile``, as ``spark-submit --py-files`` would do.
    """
    import io
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in os.walk(root):
            for name in sorted(files):
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    target = f"{new_work_path(spark, 'pyfiles')}/eventlens.zip"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(target)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)


def materialize(df, purpose: str):
    """Write ``df`` once as a table under the shared folder and read it back.

    This cuts the lineage (later actions and retries start from the stored
    files, not from the sources) with a single job, whereas an eager
    ``checkpoint()`` computes its input once to count and again to save.
    """
    path = new_work_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
