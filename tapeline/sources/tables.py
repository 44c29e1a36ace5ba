"""Reading input tables and writing the partitioned stores between stages."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Folders of the stages made within the innermost ``temporary_stages`` block.
_made_stages: ContextVar[list[str] | None] = ContextVar("made_stages", default=None)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table, stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Job outputs that are not given an explicit location, and lineage cuts, go
    under it so every executor sees them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's output of ``name`` under the shared scratch root."""
    return f"{scratch_root(spark)}/tapeline/{name}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored table back with its declared schema, columns in declared order."""
    return spark.read.schema(schema).parquet(path).select(schema.fieldNames())


def replace_partitions(df: DataFrame, path: str, by: list[str], scope: list[str], rebalance: bool = True) -> None:
    """Write ``df`` partitioned by ``by``, replacing all that is stored in ``scope``.

    ``scope`` lists folders below ``path``, such as ``trade_dt=2025-03-14``.
    Partitions that ``df`` carries are replaced when the write commits, so an
    interrupted run keeps the old rows. Partitions of the scope that it no
    longer carries are then replaced by empty ones. Other folders stay as they are.
    Without ``rebalance`` rows are written by the tasks that hold them, for rows that
    come from files of the same partitions and need no shuffle.
    """
    spark = df.sparkSession
    folders = [f"{path}/{s}" for s in scope if path_exists(spark, f"{path}/{s}")]
    # Listed together and without reading a schema, which would take a job for each folder.
    listing = spark.read.schema("listed int").option("recursiveFileLookup", True)
    stored = lambda: set(listing.parquet(*folders).inputFiles()) if folders else set()
    before = stored()
    (
        (df.hint("rebalance", *by) if rebalance else df).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )
    jvm = spark.sparkContext._jvm
    for leaf in {file.rsplit("/", 1)[0] for file in before & stored()}:
        folder = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(leaf)).toString()
        spark.createDataFrame([], df.drop(*by).schema).write.mode("overwrite").parquet(folder)


def write_by_date(df: DataFrame, path: str, days: list | None = None) -> None:
    """Write a table partitioned by ``trade_dt``.

    Only the dates present in ``df`` are replaced, so a rerun for one day, or a
    batch of late corrections, rewrites just those folders. ``days`` lists
    dates to replace even if ``df`` has no rows for them.
    """
    replace_partitions(df, path, ["trade_dt"], [f"trade_dt={day}" for day in days or []])


def dates_in(df: DataFrame) -> list:
    """The distinct trade dates of a table, in order: a list bounded by the calendar."""
    return [r[0] for r in df.select("trade_dt").distinct().orderBy("trade_dt").collect()]


def write_landing(
    events: DataFrame, path: str, batches: list[str] | None = None, load: int = 0, partition: str | None = None
) -> None:
    """Write ingested events as ``batch_id=/partition=/trade_dt=/load=`` folders.

    ``batches`` lists delivery batches that are ingested anew: whatever is
    stored of them, or of their one ``partition``, is replaced, by a batch or a
    streaming writer. ``load`` tells
    the parts of a delivery batch apart that a stream brings one after another;
    a repeated part replaces itself.
    """
    by = ["batch_id", "partition", "trade_dt", "load"]
    scope = [f"batch_id={b}" + (f"/partition={partition}" if partition else "") for b in batches or []]
    replace_partitions(events.withColumn("load", F.lit(load)), path, by, scope)


def write_partitioned(events: DataFrame, path: str, batch_id: str) -> None:
    """Write one delivery batch of ingested events to the landing store at ``path``,
    replacing that batch's folder only."""
    write_landing(events.withColumn("batch_id", F.lit(batch_id)), path, [batch_id])


def scan_partition(spark: SparkSession, path: str, tag: str, schema: T.StructType) -> DataFrame:
    """Read only the ``partition=<tag>`` folders of a landing store (partition pruning)."""
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(path)
        .where(F.col("partition") == tag)
    )


def save_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Store a stage as a catalog table at ``path`` (replacing it) and return it read back.

    The table is named with its database, so a temporary view of the same name
    neither hides it nor is read in its place.
    """
    spark = df.sparkSession
    table = f"{spark.catalog.currentDatabase()}.{name}"
    df.write.mode("overwrite").option("path", path).saveAsTable(table)
    return spark.table(table)


def query_view(df: DataFrame, name: str, sql: str, scope: str = "session", args: dict | None = None) -> DataFrame:
    """Name ``df`` as a session (temporary) or global view and run ``sql`` over it.

    A global view lives in the ``global_temp`` database, so ``sql`` must name
    it as ``global_temp.<name>``. ``args`` binds named parameters (``:day``).
    """
    if scope == "global":
        df.createOrReplaceGlobalTempView(name)
    else:
        df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql, args=args or {})


def preview(df: DataFrame, order_by: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in a fixed order, for a quick look."""
    return df.orderBy(*order_by).limit(n)


def cut_lineage(df: DataFrame, name: str = "stage", by: str | list[str] | None = None) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared ``spark.checkpoint.dir``
    folder and return it read back, cutting its lineage.

    Unlike ``checkpoint()`` on an unpersisted frame, the plan runs once; the
    stored table keeps column pruning and filter pushdown for its readers, and
    survives the loss of any executor. With ``by`` it is partitioned by that
    column, or by several, for readers that want a few of their values.
    """
    spark = df.sparkSession
    path = new_location(spark, name)
    made = _made_stages.get()
    if made is not None:
        made.append(path)
    if by:
        columns = [by] if isinstance(by, str) else by
        df.hint("rebalance", *columns).write.partitionBy(*columns).parquet(path)
        return read_stored(spark, path, df.schema)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``cut_lineage`` makes within the block when it ends.

    For jobs that store their result within the block: a frame that is read
    later still needs the stages it was built on.
    """
    made: list[str] = []
    token = _made_stages.set(made)
    try:
        yield
    finally:
        _made_stages.reset(token)
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
