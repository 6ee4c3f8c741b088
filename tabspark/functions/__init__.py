"""Column → Column functions built from Spark's native expressions."""

from tabspark.functions.money import (
    format_money, line_total, parse_amount, parse_discount,
)
from tabspark.functions.text import (
    action_label, customer_label, ledger_label, method_label, name_key,
    normalize_note, payment_text, table_state_label, truncate_description,
)
from tabspark.functions.time import (
    business_covered, business_day, business_day_end, business_day_start,
    business_range, format_time, in_range, month_label, period_label,
    resolve_range, week_number, whole_minutes,
)

__all__ = [
    "format_money", "line_total", "parse_amount", "parse_discount",
    "action_label", "customer_label", "ledger_label", "method_label", "name_key",
    "normalize_note", "payment_text", "table_state_label", "truncate_description",
    "business_covered", "business_day", "business_day_end", "business_day_start",
    "business_range", "format_time", "in_range", "month_label", "period_label",
    "resolve_range", "week_number", "whole_minutes",
]
