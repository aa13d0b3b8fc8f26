"""Column-level transforms: parsing, typing, rendering and time keys.

Every function here takes and returns Columns, so it runs inside Spark's
generated code and composes with any DataFrame, batch or streaming.
"""

from marquee.functions.values import (
    field,
    finite_number,
    is_blank,
    plain_int,
    split_plain,
)
from marquee.functions.times import (
    arrived_between, day_key, epoch_seconds_ts, floor_hour, floor_minute, in_intervals, month_key, parse_interval, utc_date,
)
from marquee.functions.events import decode_event, encode_event, is_json_object

__all__ = [
    "field", "finite_number", "is_blank", "plain_int", "split_plain",
    
    "arrived_between", "epoch_seconds_ts", "floor_hour", "floor_minute", "in_intervals",
    "parse_interval", "utc_date",
    "decode_event", "encode_event", "is_json_object",
]
