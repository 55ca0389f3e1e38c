"""Session helpers: a configured local session for tests and tools, and the
shared work folder that jobs use for checkpoints, streaming state and exports.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  Adaptive execution re-plans joins at run time
# (small sides become broadcasts, skewed partitions are split).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "epitally", extra: dict | None = None,
                  driver_memory: str = "8g") -> SparkSession:
    """A local session with the recommended settings and the web UI off."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.driver.memory", driver_memory)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage.  Only a local-mode session
    without the setting gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        root = tempfile.mkdtemp(prefix="epitally-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


# Bumped whenever the files a job keeps between runs change shape, so that a
# new version never resumes from state written by an older one.
OUTPUT_LAYOUT = 2


def job_folder(spark: SparkSession, job: str, *key_parts: object) -> str:
    """A stable folder for one job over one input, under the work root.

    The folder name includes a digest of the inputs so that different exports
    never share state, while a rerun over the same export resumes in place.
    """
    digest = hashlib.sha1("|".join(map(str, (OUTPUT_LAYOUT, *key_parts))).encode()).hexdigest()[:16]
    return os.path.join(work_root(spark), "epitally", job, digest)
