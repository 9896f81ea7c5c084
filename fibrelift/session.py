"""Session settings the jobs are written for.

On a cluster the session comes from the platform; ``build_session`` is for local runs and tests. The
settings that matter at scale are adaptive execution (partition coalescing, skew-join splitting and
runtime broadcast decisions from measured sizes) and a UTC session time zone, because every timestamp in
the response log and in the payloads is UTC.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot key (a MAC that a tenth of all terminals share) even if that takes one more shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # A POST is not idempotent: a speculative copy of a delivery task would send twice.
    "spark.speculation": "false",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "fibrelift",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and persisted intermediate tables.

    Jobs that persist an outbox, a snapshot or streaming state write below it, so the data survives the
    loss of any executor. The setting belongs to the cluster: a job on a cluster without it stops here. A
    single-machine session (``local[N]``), whose tasks all share one disk, gets a scratch folder instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        root = tempfile.mkdtemp(prefix="fibrelift-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


@contextmanager
def shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Within this block, the shuffle files of each action go as soon as it ends.

    Otherwise they stay until the driver collects garbage, so a job of many actions piles them up. A DataFrame
    that is run again shuffles its rows again.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
