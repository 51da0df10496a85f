"""Reading the day-partitioned logs and writing the day-partitioned outputs."""

from modmetrics.sources.scan import (
    EventLogs,
    load_date,
    on_load_days,
    read_log,
    scan_day,
    scan_trailing_days,
)
from modmetrics.sources.tables import DayTable

__all__ = [
    "DayTable",
    "EventLogs",
    "load_date",
    "on_load_days",
    "read_log",
    "scan_day",
    "scan_trailing_days",
]
