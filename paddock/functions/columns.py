"""Column expressions used by the load and report jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A race start time is accepted only as exactly two-digit hour, minute and
# second; anything else ("\N", "4:05:06", "14:00:00Z") gives a NULL start.
START_TIME_PATTERN = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$"


def full_name(forename: Column | str, surname: Column | str) -> Column:
    """Forename, one space, surname, exactly as stored; NULL if a part is NULL."""
    return F.concat(F.col(forename) if isinstance(forename, str) else forename,
                    F.lit(" "),
                    F.col(surname) if isinstance(surname, str) else surname)


def race_start_timestamp(date: Column | str, time: Column | str) -> Column:
    """Race date and start time read together as UTC wall time.

    A missing or malformed time gives NULL; it never fails the job and never
    defaults to midnight. The zone is part of the parsed text, so the result
    does not depend on the session time zone.
    """
    d = F.col(date) if isinstance(date, str) else date
    t = F.col(time) if isinstance(time, str) else time
    text = F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit(" "), t, F.lit("Z"))
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.when(t.rlike(START_TIME_PATTERN), parsed)


def calculated_points(position: Column | str, cutoff: int = 10) -> Column:
    """Uniform score: first place scores cutoff, the last scoring place 1."""
    p = F.col(position) if isinstance(position, str) else position
    return (F.lit(cutoff + 1) - p).cast("int")


def count_wins(position: Column | str) -> Column:
    """Number of rows with position 1; zero, never NULL."""
    p = F.col(position) if isinstance(position, str) else position
    return F.count_if(p == 1)


# Timing text: seconds with an optional fraction, optionally preceded by
# minutes and hours ("22.590", "1:31.994", "1:43:35.013").
TIMING_TEXT_PATTERN = r"^[0-9]+(:[0-9]+){0,2}(\.[0-9]+)?$"


def timing_text_ms(text: Column | str) -> Column:
    """Milliseconds of a timing text, or NULL when it is not one ("\\N", "")."""
    t = F.col(text) if isinstance(text, str) else text
    parts = F.split(t, ":")
    n = F.size(parts)

    def part(i: int) -> Column:
        return F.when(n >= i, F.element_at(parts, -i).try_cast("bigint")).otherwise(F.lit(0))
    seconds = F.element_at(parts, -1).try_cast("decimal(18,3)")
    total = part(3) * 3600 + part(2) * 60 + seconds
    return F.when(t.rlike(TIMING_TEXT_PATTERN), F.round(total * 1000).cast("bigint"))
