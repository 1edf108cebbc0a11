"""Reusable DataFrame operators: rankings, joins and the term pipeline."""

from geoscope.operators.joins import remove_stop_words
from geoscope.operators.posts import (
    filter_country_place_type,
    having_count,
    keep_places,
)
from geoscope.operators.ranking import (
    best_with_ties,
    count_over,
    global_position,
    top_k,
    top_k_per_group,
    with_position,
    within_tolerance,
)
from geoscope.operators.terms import (
    document_terms,
    explode_place_terms,
    explode_terms,
    filter_short_terms,
    filter_terms,
    report_terms,
    term_counts,
)

__all__ = [
    "filter_country_place_type",
    "having_count",
    "keep_places",
    "best_with_ties",
    "count_over",
    "global_position",
    "document_terms",
    "explode_place_terms",
    "explode_terms",
    "filter_short_terms",
    "filter_terms",
    "remove_stop_words",
    "report_terms",
    "term_counts",
    "top_k",
    "top_k_per_group",
    "with_position",
    "within_tolerance",
]
