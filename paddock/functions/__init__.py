"""Column expressions shared by the jobs. All are built-in Spark SQL
expressions, so they stay inside whole-stage code generation."""

from paddock.functions.columns import (calculated_points, count_wins, full_name,
                                       race_start_timestamp, timing_text_ms)

__all__ = ["calculated_points", "count_wins", "full_name", "race_start_timestamp",
           "timing_text_ms"]
