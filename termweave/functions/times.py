"""UTC calendar units of timestamps, whatever the session time zone.

`to_date` and `date_trunc` follow the session time zone; these work from
epoch seconds, so a job gives the same days and hours on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The start of the UTC clock hour holding a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR)
