"""Session helpers: a local session for tests and tools, and the shared
folder used for checkpoints and written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "rentlens") -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE on,
    UTC session time zone, no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.default.parallelism", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the setting is missing and the session is local, a fresh folder is
    created and registered; on a cluster the setting must be supplied, since
    a machine-local folder is not visible to every executor.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        jsc = spark.sparkContext._jsc.sc()
        existing = jsc.getCheckpointDir()
        if existing.isDefined():
            path = existing.get()
        else:
            master = spark.sparkContext.master or ""
            if not master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_CONF} to a folder shared by the cluster before running rentlens jobs"
                )
            path = tempfile.mkdtemp(prefix="rentlens-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path under the shared checkpoint folder; ``unique`` adds a fresh
    leaf so concurrent runs never share a folder."""
    root = ensure_checkpoint_dir(spark)
    leaf = list(parts)
    if unique:
        leaf.append(uuid.uuid4().hex[:12])
    return "/".join([root.rstrip("/"), *leaf])


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised in the shared checkpoint folder: a short lineage
    for iterative work that also survives the loss of executors."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
