"""Clock values for load stamps."""

from __future__ import annotations

import datetime as dt


def as_utc(stamp: dt.datetime) -> dt.datetime:
    """Aware UTC time; a naive value is taken as UTC, not as the local time
    of the machine that runs the job."""
    if stamp.tzinfo is None:
        return stamp.replace(tzinfo=dt.timezone.utc)
    return stamp.astimezone(dt.timezone.utc)
