"""Session construction and the shared working folder.

Jobs that write intermediate or output tables put them under the folder the
cluster names in ``spark.checkpoint.dir``; that folder must be on storage all
executors share.  Only when the session runs in local mode and no folder is
configured does :func:`shared_dir` create one, so tests and laptops work
without setup.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def create_session(app_name: str = "shoplens", master: str | None = None,
                   conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with adaptive execution and UTC time."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables.

    Reads the session's checkpoint folder (``spark.checkpoint.dir``).  When it
    is unset and the session is local, a fresh folder is created and set as
    the checkpoint folder; on a cluster an unset folder is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoplens-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under :func:`shared_dir` for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Cuts the lineage like a reliable checkpoint, but computes ``df`` in a
    single job (an eager RDD checkpoint computes its input twice unless it is
    cached).  Later reads see exactly the rows written, so anything that is
    not repeatable across evaluations (partition ids, sampled range bounds)
    stays fixed.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def scoped_conf(spark: SparkSession, settings: dict[str, str]):
    """Apply session settings for the duration of a block, then restore them."""
    before = {k: spark.conf.get(k, None) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)
