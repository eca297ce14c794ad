"""Where jobs write, and how a multi-table output is replaced as a whole.

A job run writes all its tables under ``<root>/<job>/run=<run_id>/`` and only
then appends one row to ``<root>/<job>/_commits``. Readers take the newest
committed run, so a run that stops part way leaves the previous complete
outputs in place, and nothing is ever deleted or overwritten in place. Both
folders live on the cluster's shared storage: the root is the session's
``spark.oncoframe.output.dir`` setting, else a folder under the SQL warehouse.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OUTPUT_CONF = "spark.oncoframe.output.dir"
_COMMIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("tables", T.ArrayType(T.StringType()))])


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/oncoframe"
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; one under the output root when unset."""
    sc = spark.sparkContext
    cp = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not cp:
        cp = output_root(spark) + "/_checkpoints"
        sc.setCheckpointDir(cp)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(cp)
    return sc.getCheckpointDir().rstrip("/")


def new_run_id() -> str:
    """Sortable, unique run id: UTC time to the microsecond plus a random tail."""
    now = time.time_ns()
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime(now // 10**9)) + \
        f"{(now // 1000) % 10**6:06d}-{uuid.uuid4().hex[:8]}"


class JobOutput:
    """The tables one run of a job writes, committed together."""

    def __init__(self, spark: SparkSession, base: str, run_id: str | None = None):
        self.spark = spark
        self.base = base.rstrip("/")
        self.run_id = run_id or new_run_id()
        self.tables: list[str] = []
        self.schemas: dict[str, T.StructType] = {}

    def path(self, table: str) -> str:
        return f"{self.base}/run={self.run_id}/{table}"

    def write(self, df: DataFrame, table: str, fmt: str = "parquet", partition_by=None,
              **options) -> str:
        p = self.path(table)
        w = df.write.mode("errorifexists").format(fmt)
        if partition_by:
            w = w.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
        for k, v in options.items():
            w = w.option(k, v)
        w.save(p)
        self.tables.append(table)
        self.schemas[table] = df.schema
        return p

    def read(self, table: str) -> DataFrame:
        """A Parquet table of this run in the schema it was written with, so that it may have no rows."""
        return self.spark.read.schema(self.schemas[table]).parquet(self.path(table))

    def commit(self) -> None:
        row = self.spark.createDataFrame([(self.run_id, self.tables)], _COMMIT_SCHEMA)
        row.coalesce(1).write.mode("append").json(f"{self.base}/_commits")


def latest_run(spark: SparkSession, base: str) -> str | None:
    """Run id of the newest committed run of a job, or None."""
    try:
        commits = spark.read.schema(_COMMIT_SCHEMA).json(f"{base.rstrip('/')}/_commits")
        row = commits.agg(F.max("run_id").alias("r")).first()
    except Exception as e:  # no commit folder yet
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return None
        raise
    return row["r"] if row else None


def read_committed(spark: SparkSession, base: str, table: str, fmt: str = "parquet") -> DataFrame:
    run = latest_run(spark, base)
    if run is None:
        raise FileNotFoundError(f"no committed run under {base}")
    return spark.read.format(fmt).load(f"{base.rstrip('/')}/run={run}/{table}")


def checkpointed(df: DataFrame, eager: bool = True) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the cluster's checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=eager)
