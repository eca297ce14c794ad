"""The stream of rejected requests: counts after stops and restarts equal those of the stored table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oncoframe.plans import request_queries
from oncoframe.sources import tables
from oncoframe.streaming import keep_first
from oncoframe.streaming.request_counts import SCHEMA, rejections_by_day

from compare import assert_same, duck

REJECTIONS_SQL = "WITH " + request_queries.VALIDATED_CTE + """, s AS (
  SELECT DISTINCT request_id, channel, CAST(sent_at AT TIME ZONE 'UTC' AS DATE) AS day FROM scoring_requests)
SELECT channel, day, count(*) AS requests, count(*) FILTER (WHERE len(errors) > 0) AS rejected_requests
FROM s JOIN v USING (request_id) GROUP BY ALL"""


@pytest.mark.parametrize("cuts", [[0.5], [0.1, 0.15, 0.9]])
def test_counts_survive_a_restart(spark, odd, tmp_path, cuts):
    requests = tables.scoring_requests(spark, odd).withColumn("_row", F.col("_metadata.row_index"))
    n = requests.count()
    bounds = [0, *[int(n * c) for c in cuts], n]
    for i, (low, high) in enumerate(zip(bounds, bounds[1:])):
        # Copies of earlier requests come again with every part.
        part = requests.where((F.col("_row") >= low) & (F.col("_row") < high) | (F.col("_row") < min(low, 20))).drop("_row")
        part.coalesce(1).write.parquet(f"{tmp_path}/in/part={i}")
        stream = spark.readStream.schema(tables.SCORING_REQUESTS).option("recursiveFileLookup", True).parquet(f"{tmp_path}/in")
        # Each part is a run of its own, which resumes from the checkpoint of the one before.
        run = (rejections_by_day(stream).writeStream.outputMode("complete").foreachBatch(keep_first.latest_snapshot_writer(f"{tmp_path}/out"))
               .option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start())
        run.awaitTermination()
    found = keep_first.latest_snapshot(spark, f"{tmp_path}/out", spark.createDataFrame([], SCHEMA).schema)
    assert_same(found, duck(odd, REJECTIONS_SQL))
    assert_same(rejections_by_day(tables.scoring_requests(spark, odd)), duck(odd, REJECTIONS_SQL))
