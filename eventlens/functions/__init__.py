"""Column expressions: Java-compatible string functions and record parsers."""

from eventlens.functions.parse import (parse_click_csv_lines, parse_click_lines,
                                       parse_sensor_lines)
from eventlens.functions.text import (java_double_text, java_split, java_string_hash,
                                      java_timestamp_text, java_trim, millis_timestamp,
                                      seconds_floor_timestamp, utf16_length)

__all__ = [
    "java_double_text", "java_split", "java_string_hash", "java_timestamp_text",
    "java_trim", "millis_timestamp", "parse_click_csv_lines", "parse_click_lines",
    "parse_sensor_lines", "seconds_floor_timestamp", "utf16_length",
]
