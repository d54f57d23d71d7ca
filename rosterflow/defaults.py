"""Default run parameters used when a job is started without its own clock or run id.

A run takes one timestamp and one run id for all its outputs, so reruns are comparable.
"""

from __future__ import annotations

import datetime as dt

RUN_TIME = dt.datetime(2026, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
RUN_ID = "rosterflow-20260101"
SALT = "s3"
