"""Where jobs write: a fresh folder under the cluster's shared checkpoint folder.

The shared folder is read from the session (``spark.checkpoint.dir`` in the
SQL conf or Spark conf, or the SparkContext's checkpoint dir). Only a local
session without that setting gets a private temporary folder, which is then
recorded as the session's checkpoint folder; a cluster session must name one,
because executors cannot see a machine-local folder.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CONF_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up locally when missing."""
    root = spark.conf.get(CONF_KEY, None) or spark.sparkContext.getConf().get(CONF_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(f"set {CONF_KEY} to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="paylake-")
    spark.conf.set(CONF_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path, unique to this call, under the shared root; Spark writers create it."""
    return f"{shared_root(spark)}/paylake/{purpose}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Cuts the lineage so that later actions read the stored rows instead of
    recomputing upstream shuffles, and a lost executor costs a re-read, not a
    recomputation.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def completed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")
