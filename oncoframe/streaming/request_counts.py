"""Requests and rejected requests per channel and day sent, kept up while requests arrive.

The state holds every request id seen and the counts, both in the query's checkpoint. There is no watermark:
a redelivered copy or a late request may come at any time, and each counts once, on the day it was sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncoframe.sources import requests as rq

SCHEMA = "channel string, day date, requests long, rejected_requests long"


def rejections_by_day(requests: DataFrame) -> DataFrame:
    """Works on a stream and on a stored table alike. Days are those of UTC, whatever the session's zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("sent_at") / 86400).cast("int"))
    sent = requests.dropDuplicates(["request_id"]).select(F.struct("channel", day.alias("day")).alias("sent"), "payload")
    checked = rq.validate(rq.parse_requests(sent, "sent"), "sent").select("sent.channel", "sent.day", "accepted")
    return checked.groupBy("channel", "day").agg(F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("accepted")).alias("rejected_requests"))
