"""Column functions: pure expressions that stay inside whole-stage codegen."""

from seatwise.functions.text import format_code, trim_unicode, is_blank
from seatwise.functions.parsing import parse_decimal, to_event_time, to_flag, to_integer
from seatwise.functions.calendar import (
    calendar_parts, day_part, hour_start, minute_window_start, epoch_micros,
    to_event_instant, from_event_instant,
)
from seatwise.functions.numeric import (
    half_up_ratio, pct_half_up, mean_half_up, round_half_up, safe_ratio, cents_sum,
    mean_exact, mean_from_parts, round_measure,
)
from seatwise.functions.lookup import map_values

__all__ = [
    "trim_unicode", "is_blank", "parse_decimal", "to_flag", "calendar_parts", "day_part",
    "hour_start", "minute_window_start", "epoch_micros", "to_event_instant",
    "from_event_instant", "half_up_ratio", "pct_half_up", "mean_half_up", "round_half_up",
    "safe_ratio", "map_values", "cents_sum", "mean_exact", "mean_from_parts", "round_measure",
    "format_code", "to_integer", "to_event_time",
]
