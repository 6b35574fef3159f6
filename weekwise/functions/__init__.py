"""Column expressions shared by the operators and jobs."""

from weekwise.functions.periods import (
    is_six_digits,
    regular_week,
    week_number,
    week_text,
    year_text,
    feed_period_parts,
)
from weekwise.functions.numeric import (
    capped,
    round_ties_up,
    round_half_away,
    safe_ratio,
    is_whole_multiple,
)
from weekwise.functions.keys import series_key, key_region, key_product
from weekwise.functions.flags import flag_code

__all__ = [
    "is_six_digits",
    "regular_week",
    "week_number",
    "week_text",
    "year_text",
    "feed_period_parts",
    "capped",
    "round_ties_up",
    "round_half_away",
    "safe_ratio",
    "is_whole_multiple",
    "series_key",
    "key_region",
    "key_product",
    "flag_code",
]
