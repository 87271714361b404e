"""Session helpers: a tuned local session for tests and benchmarks, and the
shared folder where jobs cut lineage by writing intermediate tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[8]", app: str = "seatflow",
                  shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on.

    On a cluster the session comes from the platform and already names a
    shared ``spark.checkpoint.dir``; pass ``checkpoint_dir`` only where it is
    unset, as in tests on one machine.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_KEY, checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _context(spark: SparkSession):
    """The SparkContext, or None for sessions that have none (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that iterate or change several tables write intermediate tables
    below it, so executors lost mid-job recompute from durable files rather
    than from a long lineage.
    """
    sc = _context(spark)
    root = spark.conf.get(CHECKPOINT_KEY, None) or (sc.getCheckpointDir() if sc is not None else None)
    if not root:
        master = sc.master if sc is not None else spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for "
                "intermediate tables in the session configuration")
        # A single-machine session without a configured folder: every task
        # runs on this machine, so a fresh folder of its own is shared enough.
        root = tempfile.mkdtemp(prefix="seatflow-checkpoints-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def local_path(path: str) -> str | None:
    """The local file-system path, for sessions without a JVM gateway."""
    if path.startswith("file:"):
        return path[len("file:"):]
    return path if path.startswith("/") else None


def jvm_fs(spark: SparkSession, path: str):
    """Hadoop path and file system of ``path``; (None, None) without a JVM gateway."""
    try:
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    except Exception:
        if local_path(path) is None:
            raise
        return None, None


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked of the file system that Spark uses for it."""
    p, fs = jvm_fs(spark, path)
    if fs is None:
        return os.path.exists(local_path(path))
    return bool(fs.exists(p))


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one write."""
    return f"{checkpoint_root(spark)}/seatflow-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str, **metrics):
    """Write ``df`` once as Parquet below the checkpoint root and return a
    DataFrame reading it back.

    This cuts lineage in a single job (a reliable RDD checkpoint computes its
    input twice unless cached), and the files live in the shared folder, so
    tasks lost with an executor re-read them instead of recomputing.

    Keyword ``metrics`` (name=aggregate column) are observed while writing;
    they are returned as a dict alongside the DataFrame, at no extra job.
    """
    from pyspark.sql import Observation

    spark = df.sparkSession
    path = scratch_path(spark, name)
    obs = None
    if metrics:
        obs = Observation(f"{name}-{path.rsplit('-', 1)[-1]}")
        df = df.observe(obs, *[c.alias(k) for k, c in metrics.items()])
    df.write.parquet(path)
    back = spark.read.schema(df.schema).parquet(path)
    if obs is None:
        return back
    return back, dict(obs.get)
