"""Filter match tokens: ``filter_id|version|body|default_decision``.

The text is split on every literal ``|``.  A pipe inside a body shifts the
later fields and anything past the fourth field is lost; a legacy token
``id|version`` leaves the last two fields NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from modmetrics.schemas import TOKEN_COLUMNS


def token_fields(token: Column | str) -> Column:
    """All ``|``-separated fields of a token, empty fields kept."""
    t = F.col(token) if isinstance(token, str) else token
    return F.split(t, r"\|", -1)


def token_field(token: Column | str, position: int) -> Column:
    """Field ``position`` (1-based) of a token, NULL when the token is shorter."""
    return F.try_element_at(token_fields(token), F.lit(position))


def decode_token(token: Column | str) -> list[Column]:
    """The four token columns ``filter_id, filter_version, filter_body, filter_default_decision``."""
    parts = token_fields(token)
    return [F.try_element_at(parts, F.lit(i + 1)).alias(name) for i, name in enumerate(TOKEN_COLUMNS)]
