"""Generic DataFrame operators used by the retail models."""

from shopworks.operators.history import (
    history_from_changes,
    join_as_of,
    snapshot_as_of,
    snapshot_check,
    update_history,
)
from shopworks.operators.incremental import high_water_marks, incremental_filter, merge_upsert
from shopworks.operators.joins import salted_join, top_keys
from shopworks.operators.metrics import (
    align_metrics,
    derived_metric,
    fill_nulls,
    filtered_metric,
    first_in_period,
    join_dimensions,
    join_to_spine,
    offset_join,
    query_metrics,
    ratio,
    running_total,
    simple_metric,
    time_bounds,
    time_spine,
    trailing_distinct,
    trailing_total,
)
from shopworks.operators.percentiles import exact_percentiles
from shopworks.operators.quality import (
    check_accepted_values,
    check_expression,
    check_not_null,
    check_relationship,
    check_unique,
    source_freshness,
    table_diff,
)
from shopworks.operators.ranking import first_per_key, sequence_number

__all__ = [
    "align_metrics", "check_accepted_values", "check_expression", "check_not_null", "check_relationship",
    "check_unique", "derived_metric", "exact_percentiles", "fill_nulls", "filtered_metric", "first_in_period", "first_per_key",
    "high_water_marks", "history_from_changes", "incremental_filter", "join_as_of", "join_dimensions",
    "join_to_spine", "merge_upsert", "offset_join", "query_metrics", "ratio", "running_total", "salted_join",
    "sequence_number", "simple_metric", "snapshot_as_of", "snapshot_check", "source_freshness", "table_diff",
    "time_bounds", "time_spine", "top_keys", "trailing_distinct", "trailing_total", "update_history",
]
