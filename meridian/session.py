"""Session helpers: building a session, finding the checkpoint folder, cutting lineage.

Iterative jobs (shortest paths, pointer doubling) truncate their plans every round by
writing the round as a table in the folder named by ``spark.checkpoint.dir``, so a
lost executor never loses finished rounds.  ``localCheckpoint`` is never used.
"""

from __future__ import annotations

import gc
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "meridian", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, driver_memory: str = "8g",
                  extra: dict | None = None) -> SparkSession:
    """Create (or get) a session tuned for this library's jobs.

    The checkpoint folder is taken from ``checkpoint_dir`` only when given; a
    cluster should name a shared folder in ``spark.checkpoint.dir`` instead.
    ``driver_memory`` matters in local mode, where the driver runs every task.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, str(value))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering it with the context.

    Order: a folder already set on the context, then ``spark.checkpoint.dir``.
    Only a local-mode session without either gets a fresh private folder; on a
    cluster the setting is required, because a machine-local folder would not
    survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; iterative jobs need a shared checkpoint folder")
        configured = tempfile.mkdtemp(prefix="meridian-ckpt-")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


# Folders written by ``materialize`` in this process; only these are ever removed.
_MADE: set[str] = set()


def materialize(df: DataFrame, as_table: bool = False, rows_per_file: int = 0) -> DataFrame:
    """Compute ``df`` once and return a lineage-free frame over the stored result.

    By default this is a reliable checkpoint into the shared checkpoint folder.
    With ``as_table`` the result is written as a Parquet table under that folder
    instead: slower to commit for small results, but much faster to re-read for
    large ones (columnar, compressed, filters skip data), with size statistics
    taken from the files.  Either way a lost executor loses nothing.
    ``rows_per_file`` bounds the rows of each file of such a table (0: no bound); a task decodes thousands of rows
    at once, so a table whose rows take megabytes each needs a low one.
    """
    spark = df.sparkSession
    if not as_table:
        ensure_checkpoint_dir(spark)
        return df.checkpoint(eager=True)
    path = scratch_path(spark, "table")
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    _MADE.add(path)
    out = spark.read.parquet(path)
    out._meridian_path = path
    return out


def store_clustered(df: DataFrame, *keys: str, shuffled: bool = False, path: str | None = None) -> DataFrame:
    """Write ``df`` once, clustered by ``keys``, and return a frame whose layout the planner knows.

    Joins and aggregations on these keys read the stored rows where they lie, so a loop that
    joins the same large side in every round shuffles it only here.  The files lie in the checkpoint folder, or in a
    new folder ``path`` that outlives the job (see :func:`read_clustered`).  ``shuffled`` says that the rows come from
    an aggregation or shuffle on these keys, which spares another one.
    """
    spark = df.sparkSession
    folder = path or scratch_path(spark, "clustered")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"clustered_{os.urandom(8).hex()}"
    rows = df if shuffled else df.repartition(tasks, *keys)
    rows.write.format("parquet").bucketBy(tasks, *keys).option("path", folder).saveAsTable(name)
    out = _without_catalog_entry(spark, name)
    if path is None:
        _MADE.add(folder)
        out._meridian_path = folder
    return out


def read_clustered(spark: SparkSession, path: str, tasks: int, *keys: str) -> DataFrame:
    """What :func:`store_clustered` wrote to ``path`` with ``tasks`` shuffle partitions, its layout known again."""
    name = f"clustered_{os.urandom(8).hex()}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
    quoted = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({', '.join(keys)}) INTO {tasks} BUCKETS LOCATION '{quoted}'")
    return _without_catalog_entry(spark, name)


def _without_catalog_entry(spark: SparkSession, name: str) -> DataFrame:
    """The table as a frame; its catalog entry, which only told the layout, is dropped, and its files stay."""
    out = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return out


def release(df: DataFrame) -> None:
    """Delete the folder behind a frame this process materialized; anything else is left alone."""
    path = getattr(df, "_meridian_path", None)
    if path is None or path not in _MADE:
        return
    spark = df.sparkSession
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)
    _MADE.discard(path)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of results that nothing refers to any more.

    It does so when the driver collects garbage, which is every half hour by default; a loop that shuffles much in
    each round would fill the disks before.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder for a job's intermediate tables."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{os.urandom(6).hex()}")
