"""Keep-first merging of arriving batches, for streams and for incremental refreshes.

A key (``patient_id``, all NULLs one key) contributes at most its first row
ever: the first row of every new key is emitted once (raw, or cleaned and
derived), and every key that arrived is recorded as seen, dropped ones
included, so a later row of that key is never emitted.

State lives in two append-only folders under ``base``: ``seen`` keys and
``rows`` emitted, each written per batch into an attempt folder, plus a
``_batches`` log appended after both writes. A batch id already in the log is
skipped, so replaying a batch after a restart changes nothing, and a stopped
attempt leaves only an uncommitted folder that readers ignore.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oncoframe import spec
from oncoframe.operators import cleaning, features

_LOG = T.StructType([T.StructField("batch_id", T.LongType()),
                     T.StructField("attempt", T.StringType())])


def committed(spark: SparkSession, base: str) -> DataFrame:
    """(batch_id, attempt) of committed batches; the first commit of a batch wins."""
    try:
        log = spark.read.schema(_LOG).json(f"{base}/_batches")
        log.first()
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return spark.createDataFrame([], _LOG)
        raise
    return log.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))


def _read_part(spark, base, part, schema, before=None) -> DataFrame:
    done = committed(spark, base)
    if before is not None:
        done = done.where(F.col("batch_id") < before)
    paths = [f"{base}/{part}/batch={r['batch_id']}/attempt={r['attempt']}" for r in done.collect()]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def merge_batch(batch: DataFrame, batch_id: int, base: str,
                emit: Callable[[DataFrame], DataFrame], key: str = spec.KEY_COL,
                order: str = spec.ORDER_COL) -> bool:
    """Merge one batch; returns False when the batch was already committed.

    The batch's first row per key is found with a partial-limit window (one
    row per key and input split crosses the shuffle), then anti-joined with
    the seen keys on a null-safe key (shuffle join; the seen set grows with
    the data, so it is never broadcast).
    """
    spark = batch.sparkSession
    done = committed(spark, base)
    if done.where(F.col("batch_id") == batch_id).count() > 0:
        return False
    firsts = cleaning.dedup_first(batch, [key], order)
    seen_schema = T.StructType([T.StructField(key, batch.schema[key].dataType)])
    seen = _read_part(spark, base, "seen", seen_schema, before=batch_id)
    new = firsts.join(seen, firsts[key].eqNullSafe(seen[key]), "left_anti")
    attempt = uuid.uuid4().hex
    new.select(key).write.mode("errorifexists").parquet(
        f"{base}/seen/batch={batch_id}/attempt={attempt}")
    emitted = emit(new)
    emitted.write.mode("errorifexists").parquet(f"{base}/rows/batch={batch_id}/attempt={attempt}")
    spark.createDataFrame([(batch_id, attempt)], _LOG).coalesce(1).write.mode("append") \
        .json(f"{base}/_batches")
    return True


def emitted_rows(spark: SparkSession, base: str, schema: T.StructType) -> DataFrame:
    """Every committed batch's emitted rows (the output table so far)."""
    return _read_part(spark, base, "rows", schema)


def raw_first(rows: DataFrame) -> DataFrame:
    """Emit the first row of a new key unchanged."""
    return rows


def feature_first(rows: DataFrame) -> DataFrame:
    """Emit the first row of a new key only if it passes cleaning, as a feature row."""
    kept = cleaning.drop_out_of_range(cleaning.drop_blank(rows))
    return features.derive_features(cleaning.encode_ordinal(cleaning.clamp(kept)))


def stream_merge(emit: Callable[[DataFrame], DataFrame], base: str, key: str = spec.KEY_COL,
                 order: str = spec.ORDER_COL):
    """A ``foreachBatch`` function applying :func:`merge_batch` to each micro-batch."""
    def run(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, batch_id, base, emit, key, order)
    return run


def label_counts(stream: DataFrame, label: str = spec.LABEL_COL) -> DataFrame:
    """Running rows per exact label value (NULL one group); state kept by the checkpoint."""
    return stream.groupBy(label).agg(F.count(F.lit(1)).alias("count"))


def latest_snapshot_writer(base: str):
    """``foreachBatch`` writer of complete-mode results: one snapshot folder per batch."""
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        attempt = uuid.uuid4().hex
        batch.write.mode("errorifexists").parquet(f"{base}/snapshot/batch={batch_id}/attempt={attempt}")
        spark.createDataFrame([(batch_id, attempt)], _LOG).coalesce(1).write.mode("append") \
            .json(f"{base}/_batches")
    return run


def latest_snapshot(spark: SparkSession, base: str, schema: T.StructType) -> DataFrame:
    done = committed(spark, base).orderBy(F.col("batch_id").desc()).limit(1).collect()
    if not done:
        return spark.createDataFrame([], schema)
    r = done[0]
    return spark.read.schema(schema).parquet(
        f"{base}/snapshot/batch={r['batch_id']}/attempt={r['attempt']}")
