"""Column-level building blocks shared by every operator."""

from ontime.functions.delay import (
    delay_days,
    is_late,
    severity,
    delay_class,
    delay_label,
    utc_date,
    month_start,
    month_index,
    day_index,
)
from ontime.functions.text import strip_outer, city_key, carrier_key, reason_key
from ontime.functions.dates import parse_strict_date, date_reject_reason
from ontime.functions.numbers import delay_text, rate_label, round_delay, round_half_even
from ontime.functions.kpis import (
    KPI_COLUMNS,
    delay_rate,
    delayed_count,
    finish_kpis,
    kpi_aggregates,
    late_rate,
    on_time_count,
    total_orders,
)

__all__ = [
    "delay_days",
    "is_late",
    "severity",
    "delay_class",
    "delay_label",
    "utc_date",
    "month_start",
    "month_index",
    "day_index",
    "strip_outer",
    "city_key",
    "carrier_key",
    "reason_key",
    "parse_strict_date",
    "date_reject_reason",
    "round_half_even",
    "rate_label",
    "delay_text",
    "kpi_aggregates",
    "finish_kpis",
    "late_rate",
    "KPI_COLUMNS",
    "total_orders",
    "delayed_count",
    "on_time_count",
    "delay_rate",
    "round_delay",
]
