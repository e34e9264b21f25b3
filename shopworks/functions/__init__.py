"""Column helpers: scalar expressions that stay inside Spark's code generation."""

from shopworks.functions.calendar import (
    calendar_attributes,
    metric_time,
    season,
    utc_day,
    within_hours,
)
from shopworks.functions.keys import SURROGATE_NULL, surrogate_key
from shopworks.functions.money import cents_to_dollars
from shopworks.functions.synthetic import synthetic_customer_attributes

__all__ = [
    "SURROGATE_NULL",
    "calendar_attributes",
    "cents_to_dollars",
    "metric_time",
    "season",
    "surrogate_key",
    "synthetic_customer_attributes",
    "utc_day",
    "within_hours",
]
