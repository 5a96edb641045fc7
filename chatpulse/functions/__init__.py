"""Column expressions shared by the operators; all stay JVM-side."""

from chatpulse.functions.columns import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    day_bucket,
    evaluate_once,
    floor_div_micros,
    iso_timestamp,
    json_object,
    micros_between,
    null_safe_join,
    utf8_decode,
    utf8_encode,
    window_bounds,
)

__all__ = ["MICROS_PER_DAY", "MICROS_PER_MINUTE", "MICROS_PER_SECOND",
           "day_bucket", "evaluate_once", "floor_div_micros", "iso_timestamp",
           "json_object", "micros_between", "null_safe_join", "utf8_decode",
           "utf8_encode", "window_bounds"]
