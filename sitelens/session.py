"""Session helpers: a local session for development and the shared folder jobs write to."""

from __future__ import annotations

import tempfile
import uuid
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Up to so many rows, the small side of a join is sent to every task.
SENT_ROWS = 50_000


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "sitelens") -> SparkSession:
    """A local session with adaptive execution on, for development and tests."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``); jobs write only below it."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: jobs need a shared folder for checkpoints and outputs"
            )
        root = tempfile.mkdtemp(prefix="run-")
        warnings.warn(f"spark.checkpoint.dir is unset; this local session uses {root}", stacklevel=2)
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job, below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/sitelens/{purpose}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint in the shared folder, ending its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back: its size is known from then on, which joins are planned by."""
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_small(df: DataFrame) -> DataFrame:
    """``df``, to be sent to every task when joined if it has at most ``SENT_ROWS`` rows. Counts them, so ``df`` should be cheap."""
    return F.broadcast(df) if df.limit(SENT_ROWS + 1).count() <= SENT_ROWS else df


def dealt_out(df: DataFrame) -> DataFrame:
    """``df`` in equal parts for all cores, for costly work on rows that may come from one small file."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
