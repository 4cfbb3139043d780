"""Session helpers: where jobs keep the tables they write, and a session for local use."""

from __future__ import annotations

from pyspark.sql import SparkSession

from starloom.plans.warehouse import new_id

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their warehouses, staging and stream checkpoints below it, never to a
    machine-local temporary folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder every executor can reach (e.g. on HDFS or S3)"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, kind: str) -> str:
    """A fresh folder below the work root for one job run."""
    return f"{work_root(spark)}/starloom/{kind}/{new_id()}"


def local_session(app: str = "starloom", cores: int = 8, shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the settings the jobs assume (UTC, adaptive execution with
    size-based coalescing and skew handling, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Coalesce shuffle output towards the advisory partition size (64 MB) rather than
        # keeping one partition per core: small tables become one file, large ones get
        # evenly sized files.
        .config("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
