"""Reusable DataFrame-to-DataFrame operators.

They take column names as arguments and know nothing about books or products; the jobs in
``tablewright.plans`` bind them to tables.
"""

from tablewright.operators.components import connected_components
from tablewright.operators.near_text import near_pairs
from tablewright.operators.nearest import nearest_rows
from tablewright.operators.ordering import (
    lower_median,
    max_of_preceding,
    number_rows,
    previous_row,
    running_totals,
    top_n_per_group,
)
from tablewright.operators.quality import (
    duplicate_keys,
    missing_references,
    overlong_text,
    repeated_rows,
    unique_by_key,
)

__all__ = [
    "connected_components",
    "duplicate_keys",
    "lower_median",
    "max_of_preceding",
    "missing_references",
    "near_pairs",
    "nearest_rows",
    "number_rows",
    "overlong_text",
    "previous_row",
    "repeated_rows",
    "running_totals",
    "top_n_per_group",
    "unique_by_key",
]
