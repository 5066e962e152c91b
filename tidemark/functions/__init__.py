"""Column expressions used across the library; all are Spark built-ins composed in the JVM."""

from tidemark.functions.parsing import (
    leading_int,
    parse_time_text,
    prefix_number,
    strict_number,
    trim_ws,
)
from tidemark.functions.formatting import grouped_2dp, pct_2dp
