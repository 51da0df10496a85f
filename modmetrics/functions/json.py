"""JSON payloads held in string columns, read through Spark's VARIANT type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modmetrics.config import FILTER_SOURCE

STRING_ARRAY = "array<string>"

# Locations of the filter tokens nested in other producers' verdicts, tried in
# order; the first one present wins.  Index 0 is read under the misspelled key
# some producers send, indexes 1 to 3 under the correct one.
NESTED_MATCH_PATHS = (
    "$[0].extra.matchesComressed",
    "$[1].extra.matchesCompressed",
    "$[2].extra.matchesCompressed",
    "$[3].extra.matchesCompressed",
)

# ``rules`` texts that mean "only the filters fired" (compared as exact text).
FILTERS_ONLY_RULES = ("[]", '["ad-filters"]')


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _is_string_array(text: Column) -> Column:
    return F.coalesce(F.schema_of_variant(F.try_parse_json(text)).isin("ARRAY<STRING>", "ARRAY<VOID>"), F.lit(False))


def _not_a_string_array(text: Column) -> Column:
    return F.raise_error(F.concat(F.lit("not a JSON array of strings: "), F.substring(text, 1, 100)))


def json_string_array(text: Column | str, strict: bool = True) -> Column:
    """Parse JSON text into ``array<string>``.

    Text that is not a JSON array of strings (malformed, another kind of value,
    or an array with numbers or objects in it) fails the query with
    ``strict=True`` and gives NULL with ``strict=False``.  NULL text gives NULL.
    """
    t = _col(text)
    is_array = _is_string_array(t)
    array = F.from_json(t, STRING_ARRAY)  # several times faster than a cast of the variant
    if not strict:
        return F.when(is_array, array)
    return F.when(is_array, array).when(t.isNotNull(), _not_a_string_array(t).cast(STRING_ARRAY))


def checked_string_array(text: Column | str) -> Column:
    """The text itself; text that is not a JSON array of strings fails the query."""
    t = _col(text)
    return F.when(t.isNull() | _is_string_array(t), t).otherwise(_not_a_string_array(t).cast("string"))


def require_string_arrays(rows: DataFrame, column: str) -> None:
    """Fail if any row's text is not a JSON array of strings, whatever later filters would skip."""
    bad = rows.where(F.col(column).isNotNull() & json_string_array(column, strict=False).isNull())
    example = bad.select(F.substring(column, 1, 100)).first()
    if example is not None:
        raise ValueError(f"{column} is not a JSON array of strings: {example[0]!r}")


def json_path(text: Column | str, path: str) -> Column:
    """Value at a JSON path as VARIANT; SQL NULL when missing or malformed.

    A JSON ``null`` at the path is a present (variant null) value, not SQL NULL.
    """
    return F.try_variant_get(F.try_parse_json(_col(text)), path, "variant")


def first_present(text: Column | str, paths: Sequence[str]) -> Column:
    """The first of ``paths`` present in the JSON text, as VARIANT."""
    parsed = F.try_parse_json(_col(text))
    return F.coalesce(*[F.try_variant_get(parsed, p, "variant") for p in paths])


def nested_matches(other_verdicts: Column | str, paths: Sequence[str] = NESTED_MATCH_PATHS) -> Column:
    """Token array nested in ``other_verdicts`` at the first present path.

    A JSON ``null`` there still wins and yields NULL (no hits), as does a value
    that is not a string array.
    """
    return F.try_variant_get(first_present(other_verdicts, paths), "$", STRING_ARRAY)


def other_rule_flag(rules: Column | str) -> Column:
    """1 when ``rules`` names a rule engine besides the filters, else 0.

    Compared as exact text: NULL, ``[]`` and ``["ad-filters"]`` give 0, while a
    differently spaced ``[ "ad-filters" ]`` gives 1.
    """
    r = _col(rules)
    return F.when(r.isNotNull() & ~r.isin(*FILTERS_ONLY_RULES), 1).otherwise(0)


def is_filter_source(source: Column | str) -> Column:
    return _col(source) == FILTER_SOURCE
