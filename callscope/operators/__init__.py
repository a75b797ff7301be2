"""Relational building blocks of the reports."""

from callscope.operators.filters import in_time_range, not_of_type, of_types, on_day, on_days
from callscope.operators.joins import (
    attach_agent,
    attach_campaign,
    attach_disposition,
    attach_history_weight,
    attach_lookup,
    attach_merchant_weight,
    attach_ticket,
    expand_weights,
    history_counts,
    merchant_fanout,
    merchant_weights,
    recording_call_pairs,
    ticket_per_phone,
    with_unit_weight,
)
from callscope.operators.layout import manifest_layout, placeholder_columns, project_fields
from callscope.operators.reduce import duplicates, observe_rows, stack_lists, top_k

__all__ = [
    "attach_agent",
    "attach_campaign",
    "attach_disposition",
    "attach_history_weight",
    "attach_lookup",
    "attach_merchant_weight",
    "attach_ticket",
    "duplicates",
    "expand_weights",
    "history_counts",
    "in_time_range",
    "manifest_layout",
    "merchant_fanout",
    "merchant_weights",
    "not_of_type",
    "observe_rows",
    "of_types",
    "on_day",
    "on_days",
    "placeholder_columns",
    "project_fields",
    "recording_call_pairs",
    "stack_lists",
    "ticket_per_phone",
    "top_k",
    "with_unit_weight",
]
