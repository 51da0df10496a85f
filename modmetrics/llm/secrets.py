"""Find credentials in texts, also those that only their neighbours give away.

Strong patterns (a keyword with a value, an access identifier, a long hex
string) are reported wherever they match.  Weak ones - a bare 40-character key,
an endpoint with a host name - are common in harmless text and are reported only
when they complete a credential: an interval join pairs them with the access
identifiers and secrets at most ``scope`` characters away in the same document.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modmetrics.config import checkpointed

KEYWORD = r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
#: Patterns that count on their own, in the order in which equal starts are listed.
BASE = {"assign": KEYWORD, "access": r"AKIA[A-Z0-9]{12,}", "hex": r"[0-9a-f]{32,}"}
#: Patterns that count only beside their complement.
WEAK = {
    "key": r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-]))"
    r"(?=[A-Za-z+/]*[0-9])(?=[A-Z0-9+/]*[a-z])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{40}",
    "endpoint": r"(?:https?|s3|ftp|jdbc:[a-z]+)://[A-Za-z0-9._~:@%-]+",
}
#: What completes each weak kind.
COMPLEMENTS = {"key": ["access", "endpoint"], "endpoint": ["access", "assign", "key"]}
ORDER = [*BASE, *WEAK]
LEAST_VALUE = 8
#: Matches whose offsets are summed in one go.
PART = 256
SPANS = "array<struct<start:int,kind:int,end:int>>"


def match_spans(text: Column, kind: str, pattern: str) -> Column:
    """``start, kind, end`` of every match, left to right, in code points.

    The texts between the matches and the matches themselves alternate, so the
    running sum of their lengths gives the offsets.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    long_enough = (
        (lambda m: F.length(F.regexp_extract(m, KEYWORD, 2)) >= LEAST_VALUE) if kind == "assign" else (lambda m: F.lit(True))
    )
    lengths = F.zip_with(
        gaps,
        matches,
        lambda gap, m: F.struct(F.length(gap).alias("gap"), F.length(m).alias("match"), long_enough(m).alias("counts")),
    )
    lengths = F.filter(lengths, lambda x: x["match"].isNotNull())  # the last gap has no match after it
    empty = F.array().cast(SPANS)

    def spans_of(part: Column, start: Column) -> Column:
        """Where the part ends, and its spans."""

        def add(state: Column, x: Column) -> Column:
            begin = state["at"] + x["gap"]
            span = F.struct(begin.alias("start"), F.lit(ORDER.index(kind)).alias("kind"), (begin + x["match"]).alias("end"))
            spans = F.when(x["counts"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
            return F.struct((begin + x["match"]).alias("at"), spans.alias("spans"))

        return F.aggregate(part, F.struct(start.alias("at"), empty.alias("spans")), add)

    # Each step copies the spans so far, so they are gathered in parts of a fixed length.
    def cut(every: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(every), F.lit(PART)), lambda i: F.slice(every, i + 1, PART))

    parts = F.flatten(F.transform(F.array(lengths), cut))  # bound to a name, or it would be computed for every part
    nothing = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    found = F.aggregate(
        parts,
        F.struct(nothing.alias("last"), F.array().cast(f"array<{SPANS}>").alias("done")),
        lambda state, part: F.struct(
            spans_of(part, state["last"]["at"]).alias("last"), F.concat(state["done"], F.array(state["last"]["spans"])).alias("done")
        ),
        lambda state: F.flatten(F.concat(state["done"], F.array(state["last"]["spans"]))),
    )
    return F.when(text.rlike(pattern), found).otherwise(empty)


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*map(F.lit, ORDER))
    return F.concat_ws(
        ",", F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"]))
    )


def linked_spans(spans: DataFrame, scope: int) -> DataFrame:
    """The weak spans of ``doc, start, end, kind`` rows that have a complement within ``scope`` characters.

    Positions are divided into buckets as wide as the scope; a span looks for
    its complement in all buckets that it touches and the two beside them, so a
    document with many matches is spread over many keys.  A span is returned
    once for each of its buckets that has a complement.
    """
    first, last = F.floor(F.col("start") / scope), F.floor(F.col("end") / scope)
    weak = spans.where(F.col("kind") >= len(BASE)).withColumn("bucket", F.explode(F.sequence(first, last)))
    pairs = F.create_map(
        *[x for kind, others in COMPLEMENTS.items() for x in (F.lit(ORDER.index(kind)), F.array(*[F.lit(ORDER.index(o)) for o in others]))]
    )
    near = spans.select(
        F.col("doc").alias("in_doc"),
        F.col("start").alias("from"),
        F.col("end").alias("to"),
        F.col("kind").alias("other"),
        F.explode(F.sequence(first - 1, last + 1)).alias("near"),
    )
    close = (F.col("from") <= F.col("end") + scope) & (F.col("to") + scope >= F.col("start"))
    return weak.join(
        near,
        (F.col("doc") == F.col("in_doc"))
        & (F.col("bucket") == F.col("near"))
        & close
        & F.array_contains(pairs[F.col("kind")], F.col("other")),
        "left_semi",
    ).select("doc", "start", "end", "kind")


def find_secrets(docs: DataFrame, scope: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Credentials of every whole text, a row for each input row.

    Returns ``id, base, spans``: arrays of ``start, kind, end`` (code points, end
    exclusive; ``kind`` numbers :data:`ORDER`) in order of start, then kind.
    ``base`` holds the strong matches, ``spans`` also the linked weak ones.

    Null and empty texts have none.  Repeated rows share their id's linked
    spans, which are the same when the texts are; a null id gets only its strong
    matches.  Only the two named columns are read, so other names cannot clash.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = checkpointed(
        docs.select(
            F.col(id_col).alias("doc"),
            F.array_sort(F.concat(*[match_spans(text, k, p) for k, p in BASE.items()])).alias("base"),
            F.concat(*[match_spans(text, k, p) for k, p in WEAK.items()]).alias("weak"),
        )
    )
    # Only documents with a weak part take part in the interval join.
    parts = found.where(F.size("weak") > 0).select("doc", F.explode(F.concat("base", "weak")).alias("span"))
    linked = (
        linked_spans(parts.select("doc", "span.*"), scope)
        .distinct()
        .groupBy(F.col("doc").alias("of"))
        .agg(F.collect_list(F.struct("start", "kind", "end")).alias("linked"))
    )
    none = F.array().cast(SPANS)
    return found.join(linked, F.col("doc") == F.col("of"), "left").select(
        F.col("doc").alias(id_col),
        "base",
        F.array_sort(F.concat("base", F.coalesce("linked", none))).alias("spans"),
    )
