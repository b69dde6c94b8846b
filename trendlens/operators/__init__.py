"""Reusable DataFrame operators."""

from trendlens.operators.ranking import first_row_per_key, top_k, top_n_per_group
from trendlens.operators.gains import counter_gain
from trendlens.operators.documents import collect_document, keyed_struct_list, order_struct_list, sorted_struct_list

__all__ = [
    "first_row_per_key",
    "top_k",
    "top_n_per_group",
    "counter_gain",
    "collect_document",
    "keyed_struct_list",
    "order_struct_list",
    "sorted_struct_list",
]
