"""Streaming jobs that incrementally update warehouse tables, handling late and duplicate rows."""

from tallyhouse.streaming.country_sales import stream_daily_country_sales
from tallyhouse.streaming.person_versions import stream_scd2_load
from tallyhouse.streaming.stock_levels import stream_stock_admission
from tallyhouse.streaming.student_subjects import stream_subject_changes

__all__ = [
    "stream_daily_country_sales",
    "stream_scd2_load",
    "stream_stock_admission",
    "stream_subject_changes",
]
