"""Session settings and where the library keeps the tables it writes."""

from __future__ import annotations

from pyspark.sql import SparkSession

STORE_CONF = "spark.docmart.warehouse"

# Settings the jobs are written against: adaptive execution (runtime broadcast
# and skew-join splitting), UTC session time, no UI server.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "docmart", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get(key, None)
    except Exception:
        return None


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    return _conf(spark, "spark.checkpoint.dir")


def store_root(spark: SparkSession) -> str:
    """Root folder of written tables.

    Taken from ``spark.docmart.warehouse``; else the shared checkpoint folder. Only a session that runs on one
    machine may go without both; it uses its SQL warehouse folder.
    """
    root = _conf(spark, STORE_CONF) or checkpoint_dir(spark)
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {STORE_CONF} or spark.checkpoint.dir to a folder that all executors share")
    return (root or _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse").rstrip("/") + "/docmart"
