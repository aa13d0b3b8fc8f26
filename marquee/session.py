"""Session settings and the shared work folder.

Jobs never pick a master or a machine-local folder: they use the session
they are given.  Intermediate tables, stream checkpoints and job outputs
that a query needs to read back go under the folder the cluster names in
`spark.checkpoint.dir`, so they survive the loss of any executor.
"""

import posixpath
import uuid

from pyspark.sql import SparkSession

# Settings a session for these jobs should carry; the builder below applies them.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.json.enablePartialResults": "true",
    # The minute rollup has close to one group per event, each with sketch
    # buffers; keep them in the hash aggregate instead of falling back to a
    # sort after 128 groups per task.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "65536",
}


def build_session(app_name: str = "marquee", **conf) -> SparkSession:
    """A session with the recommended settings; the master comes from spark-submit."""
    b = SparkSession.builder.appName(app_name)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Taken from `spark.checkpoint.dir` (or the context's checkpoint folder);
    when neither is set, the warehouse folder, which is shared storage on a
    cluster, is used.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "_marquee")
    return d


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder, unique to this call."""
    return posixpath.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Set the context's checkpoint folder from the shared folder when unset."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(posixpath.join(shared_dir(spark), "checkpoints"))
    return spark.sparkContext.getCheckpointDir()
