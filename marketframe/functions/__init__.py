"""Column expressions built only from Spark built-ins."""

from marketframe.functions.dates import (
    month_of,
    parse_mixed_date,
    read_instant,
    utc_date,
)
from marketframe.functions.maps import struct_to_map
from marketframe.functions.payloads import (
    PayloadColumns,
    payload_columns,
    response_outcome,
)

__all__ = [
    "PayloadColumns",
    "month_of",
    "parse_mixed_date",
    "payload_columns",
    "read_instant",
    "response_outcome",
    "struct_to_map",
    "utc_date",
]
