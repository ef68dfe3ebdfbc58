"""Session settings and the shared work folder.

Jobs that write intermediate or output tables put them under the folder
named by ``spark.checkpoint.dir``, which a cluster points at shared storage.
Only a local-mode session without that setting gets a private folder, so a
job on a cluster never writes to one machine's local disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


#: Whether a query's shuffle files are removed when it ends, rather than with the driver's next garbage collection.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; all calendar values are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _context(spark: SparkSession):
    """The SparkContext, or None for sessions without one (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def shared_folder(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Raises when it is unset on a cluster; a local-mode session without it
    gets a fresh private folder, registered as its checkpoint folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    sc = _context(spark)
    if not folder:
        folder = sc.getCheckpointDir() if sc is not None else None
        if not folder:
            if sc is None or not sc.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
            folder = tempfile.mkdtemp(prefix="cardlens-")
            sc.setCheckpointDir(folder)
    elif sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` under the shared checkpoint folder and return it with
    its lineage cut, so a lost executor does not recompute everything before it.

    The result needs the shuffle files behind it no more, so they go at once."""
    spark = df.sparkSession
    shared_folder(spark)
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        # A new query, as the setting is read when one is made.
        return df.select("*").checkpoint(eager=True)
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES)
        else:
            spark.conf.set(_FREE_SHUFFLES, before)


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared folder for one job's output."""
    return f"{shared_folder(spark)}/cardlens/{name}-{uuid.uuid4().hex[:12]}"
