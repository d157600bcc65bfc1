"""Column-level building blocks shared by the operators."""

from cohortlens.functions.dates import month_label, month_offset, month_start, wall_date
from cohortlens.functions.rates import mean_rate, mean_rate_rounded, rate, rate_units, units_of

__all__ = [
    "mean_rate",
    "mean_rate_rounded",
    "month_label",
    "month_offset",
    "month_start",
    "rate",
    "rate_units",
    "units_of",
    "wall_date",
]
