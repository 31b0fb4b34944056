"""Session defaults and the shared folders jobs write to."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar arithmetic, adaptive execution
# (runtime broadcast conversion from measured sizes, partition coalescing and
# skew-join splitting for hot keys such as a walk-in customer or a best-selling
# product; a sort-merge join becomes a shuffled hash join when every measured
# build-side partition fits a 64 MB hash map, which skips sorting both sides),
# and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    # Checkpoints taken to reuse a small intermediate table are removed by
    # Spark once the table is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "salesdeck",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Falls back to a folder under the warehouse only when the session names
    none, and registers it with the SparkContext so ``DataFrame.checkpoint``
    works.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = _warehouse(spark) + "/_checkpoints"
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def output_dir(spark: SparkSession, area: str) -> str:
    """Folder for one output area (``serving``, ``lake``, ``exports`` ...).

    ``spark.salesdeck.output.dir`` overrides the base; otherwise outputs live under
    the session's warehouse folder, which on a cluster is shared storage.
    """
    base = spark.conf.get("spark.salesdeck.output.dir", None) or (_warehouse(spark) + "/salesdeck")
    return f"{base.rstrip('/')}/{area}"


def ensure_utc(spark: SparkSession) -> None:
    """Calendar parts and date decoding are defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
