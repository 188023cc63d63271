"""Run parameters of the sales platform's scheduled jobs.

The clock, batch stamps and report selections are arguments of every operator;
these are the values the nightly run of 2025-07-01 uses.
"""

from __future__ import annotations

import datetime as dt

AS_OF = dt.date(2025, 7, 1)
RUN_TS = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
RUN_END_TS = dt.datetime(2025, 7, 1, 0, 10, tzinfo=dt.timezone.utc)
RUN_BATCH = "R20250701"
SOURCE_TABLE = "dbo.sales"
INCREMENTAL_PIPELINE = "IncrementalLoad"
REPORT_START = dt.date(2021, 1, 1)
REPORT_END = dt.date(2024, 12, 31)
HISTORY_CUTOFF_BATCH = "B20241230"
SAMPLE_BATCH = "B20240108"
