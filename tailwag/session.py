"""Session helpers: a local session for development and the shared job folder.

Jobs write curated tables, models, priors and metrics below one shared
folder.  On a cluster that is the reliable folder the cluster names in
``spark.checkpoint.dir`` (or an explicit ``tailwag.workspace`` setting); the
library never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

WORKSPACE_CONF = "tailwag.workspace"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tailwag") -> SparkSession:
    """A local session with the settings the jobs assume (ANSI on, AQE on, UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder the session names, or an error if none is set."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
            d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a shared, reliable folder"
        )
    return d


def workspace(spark: SparkSession) -> str:
    """Root folder for job outputs: ``tailwag.workspace``, else ``<spark.checkpoint.dir>/tailwag``.

    The configured checkpoint folder is used rather than the per-application
    sub-folder Spark creates in it, so saved models and curated tables
    outlive the session that wrote them.
    """
    w = spark.conf.get(WORKSPACE_CONF, None)
    if w:
        return w.rstrip("/")
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return base.rstrip("/") + "/tailwag"


def dataset_folder(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """A job output folder for one input data set, so data sets never share artifacts."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return "/".join([workspace(spark), tag, *parts])
