"""Column-expression helpers built only from ``pyspark.sql.functions``."""

from ledgerline.functions.calendar import (
    date_key,
    month_days,
    monday_week,
    quarter_label,
)
from ledgerline.functions.numeric import (
    ratio_as_double,
    round_ratio_half_away,
)
from ledgerline.functions.parse import (
    digits_padded,
    plain_decimal_or_zero,
    plain_integer_or_zero,
    strict_date,
)
from ledgerline.functions.text import (
    contains_ignore_case,
    halve_space_runs,
    normalize_spaces,
    strip_spaces,
)

__all__ = [
    "contains_ignore_case",
    "date_key",
    "digits_padded",
    "halve_space_runs",
    "monday_week",
    "month_days",
    "normalize_spaces",
    "plain_decimal_or_zero",
    "plain_integer_or_zero",
    "quarter_label",
    "ratio_as_double",
    "round_ratio_half_away",
    "strict_date",
    "strip_spaces",
]
