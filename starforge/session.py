"""Session defaults and the shared work folder.

Jobs that write tables, hand-off files or streaming checkpoints put them under
the cluster's shared checkpoint folder (``spark.checkpoint.dir``), in a fresh
sub-folder per run, so nothing is ever overwritten in place and no path given
by a caller is removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Session settings every job relies on: adaptive execution (runtime
#: re-planning, partition coalescing, skew-join splitting) and ANSI casts.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(app_name: str = "starforge", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``conf`` may carry ``spark.checkpoint.dir``; on a cluster it names the
    shared folder every job writes into.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (trailing slash removed).

    A local-mode session without one gets a fresh scratch folder; a cluster
    session must name it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # one machine: a fresh local folder is shared by every executor thread
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starforge-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder for "
            "written tables, hand-off files and streaming checkpoints")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd-checkpoints")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/starforge/{job}/{uuid.uuid4().hex}"


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and cut its lineage.

    Used where one intermediate result feeds several actions (a code
    catalogue joined twice, rows sampled and then numbered); later reads
    come from the checkpoint instead of recomputing the plan, and a lost
    executor does not force a recompute from the raw input.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written_once(df, job: str):
    """Write ``df`` as Parquet to a new folder of ``job`` and read it back; unlike a checkpoint, its size is known to the planner."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
