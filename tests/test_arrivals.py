"""Arrival-time queries match their DuckDB statements."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from termweave.operators import arrivals


def test_watermark_drops_files_written_too_early(spark):
    t = dt.datetime
    entries = spark.createDataFrame([
        (1, "/a", "a", t(2026, 1, 2, 10, 0), t(2026, 1, 2, 10, 5)),
        (2, "/b", "b", t(2026, 1, 1, 9, 0), t(2026, 1, 2, 11, 30)),   # more than 24 h behind: late
        (3, "/c", "c", t(2026, 1, 1, 11, 0), t(2026, 1, 2, 11, 40)),  # within 24 h: kept
        (4, "/d", "d", t(2026, 1, 1, 12, 0), t(2026, 1, 2, 10, 50)),  # same batch as file 1: kept
    ], "file_id bigint, path string, doc string, modified_at timestamp, ingested_at timestamp")
    lines = spark.createDataFrame([("a", 1, 1, "x y"), ("b", 2, 1, "z"), ("c", 3, 1, "p q r")],
                                  "doc string, file_id bigint, line_no bigint, text string")
    late = [r.file_id for r in arrivals.late_files(entries).collect()]
    assert late == [2]
    rows = {r.window_start: (r.files, r.tokens, r.lines)
            for r in arrivals.hourly_token_volume(entries, lines).collect()}
    assert rows == {t(2026, 1, 2, 10, 0): (1, 2, 1), t(2026, 1, 1, 11, 0): (1, 3, 1), t(2026, 1, 1, 12, 0): (1, 0, 0)}
