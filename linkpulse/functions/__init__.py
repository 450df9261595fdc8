"""Column expressions: payload decoding, report rounding, time arithmetic."""

from linkpulse.functions.decode import decode_payload, parse_event_time, utf8_text
from linkpulse.functions.rounding import round_half_away, round_half_even
from linkpulse.functions.timeutil import as_of_literal, duration_micros

__all__ = [
    "decode_payload",
    "parse_event_time",
    "utf8_text",
    "round_half_away",
    "round_half_even",
    "as_of_literal",
    "duration_micros",
]
