"""Session helpers: a tuned SparkSession for local runs and the shared checkpoint folder."""

from __future__ import annotations

import os
import re

from pyspark.sql import SparkSession

# Settings that matter for every job in this package, whatever the cluster size.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "freightlake",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a SparkSession with adaptive execution on and the UI off.

    A local session gets one shuffle partition per core unless told otherwise: streams keep a state store
    for each, and the usual 200 would take minutes for a small feed.
    """
    if shuffle_partitions is None and (cores := re.fullmatch(r"local\[(\d+|\*)\]", master)):
        shuffle_partitions = os.cpu_count() if cores[1] == "*" else int(cores[1])
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``, if any.

    The context's own checkpoint directory wins when one has been set on it already.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Make ``Dataset.checkpoint()`` usable.

    Uses the session's ``spark.checkpoint.dir`` when it is set and only falls back to
    ``fallback`` (a folder under the shared lake root) when the session names none.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or fallback
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir() or target
