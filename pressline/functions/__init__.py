"""Column expressions shared by the jobs. All of them stay inside the JVM."""

from pressline.functions.records import record_columns, social_leaf_columns
from pressline.functions.social import record_shares, all_shares_present
from pressline.functions.times import parse_instant, utc_date

__all__ = [
    "record_columns",
    "social_leaf_columns",
    "record_shares",
    "all_shares_present",
    "parse_instant",
    "utc_date",
]
