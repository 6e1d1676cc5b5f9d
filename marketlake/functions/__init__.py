"""Column expressions shared by the operators."""

from marketlake.functions.dates import PERIODS, add_months, local_date, parse_period, period_start
from marketlake.functions.numeric import (
    cents,
    exact_mean,
    is_bad_close,
    price_overflows,
    rounded_div,
    scaled,
    to_price,
    to_volume,
    volume_unstorable,
)

__all__ = [
    "PERIODS",
    "add_months",
    "cents",
    "exact_mean",
    "is_bad_close",
    "local_date",
    "parse_period",
    "period_start",
    "price_overflows",
    "rounded_div",
    "scaled",
    "to_price",
    "to_volume",
    "volume_unstorable",
]
