"""Reusable DataFrame operators built from Spark built-ins."""

from modmetrics.operators.asof import asof_join, asof_join_backward
from modmetrics.operators.groups import (
    explode_tokens,
    flag_keys,
    top_n_per_group,
)

__all__ = ["asof_join", "asof_join_backward", "explode_tokens", "flag_keys", "top_n_per_group"]
