"""Session settings and lineage cutting.

Iterative jobs (the closure's pointer doubling, the rounds of the change applier)
reuse each round's result twice, so every round is materialised. On a cluster
that must survive executor loss, which rules out local checkpoints: a round is
written to the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def get_session(master: str = "local[*]", shuffle_partitions: int = 8,
                app_name: str = "orgscope", extra: dict | None = None,
                driver_memory: str = "16g") -> SparkSession:
    """Build (or reuse) a session with the settings these jobs assume.

    Adaptive execution stays on: it turns a join into a broadcast only when
    the runtime size of a side is below the broadcast threshold, and splits
    skewed partitions (the top of the hierarchy is a hot key of the closure).
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", driver_memory))
    for key, value in {**_RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or a directory set on the context). Only a
    local-mode session without one gets a fresh private folder, so that tests
    and single-machine runs work; a cluster must name a shared folder itself.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="orgscope-ckpt-"))
        return sc.getCheckpointDir()
    return None


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    if base is None:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably and return a DataFrame without its lineage.

    Uses ``checkpoint()`` into the shared checkpoint folder, which survives the
    loss of any executor.
    """
    if checkpoint_dir(df.sparkSession) is None:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    # A reliable checkpoint computes its input once for the action and once
    # more to write the files; persisting first makes the second pass a read.
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def stored_rows(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet below the shared checkpoint folder, and read from there.

    Like ``cut_lineage``, for whole tables of which later steps read single columns or few rows: these need
    not go through all of it, and the wide rows are neither cached nor serialised one by one.
    """
    path = scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_few_partitions(df: DataFrame) -> DataFrame:
    """``df`` in at most as many partitions as a shuffle makes.

    A loop that unites what it keeps with what it changed adds partitions in every
    round; merging them again keeps later rounds as cheap as the first.
    """
    return df.coalesce(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
