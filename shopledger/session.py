"""Session and scratch-space helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Jobs that run at a time where several are independent.
SIDE_BY_SIDE = 6


def build_session(app_name: str = "shopledger", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured for the warehouse jobs.

    AQE stays on so Spark coalesces small shuffle partitions, splits skewed
    join partitions (the walk-in guest account holds a large share of all
    orders) and turns joins against small dimension tables into broadcasts
    after measuring them.  The session time zone is pinned to UTC because all
    timestamps in the data are zone-less.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``).  Only a local-mode session without one gets a
    fresh folder of its own; on a cluster the setting must name shared
    storage, so its absence is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shopledger-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running shopledger jobs")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint folder for one job's state."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def side_by_side(spark: SparkSession, job: Callable, items: Iterable) -> list:
    """The results of ``job`` for each item, in order.

    Jobs overlap, so that one with few or uneven tasks leaves no cores idle."""
    checkpoint_dir(spark)
    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(job), item) for item in items]
        return [one.result() for one in started]
