"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<name>.sql`` file beside the plans is a plain statement of one job's
result over the input logs registered as views ``decisions``, ``dequeued`` and
``verdicts``.  Tests run it in DuckDB and compare with the Spark job.
Placeholders: ``{d}`` run date (``{yyyy}``, ``{mm}``, ``{dd}`` its parts),
``{start}`` and ``{end}`` range ends, ``{sql:name}`` another statement as a
subquery (``{sql:name@-1}`` for the day before), and options as keyword
arguments.
"""

from __future__ import annotations

import datetime as dt
import re
from pathlib import Path

from modmetrics.config import as_date

_HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(
    name: str,
    run_date: dt.date | str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    **options: str,
) -> str:
    """The SQL of job ``name`` with its dates and options filled in."""
    d = as_date(run_date)
    s = as_date(start) if start is not None else d - dt.timedelta(days=6)
    e = as_date(end) if end is not None else d
    text = (_HERE / f"{name}.sql").read_text()
    def include(m: re.Match) -> str:
        shift = dt.timedelta(days=int(m.group(2) or 0))
        return "(\n" + reference_sql(m.group(1), d + shift, s, e, **options) + "\n)"

    text = re.sub(r"\{sql:(\w+)(?:@([+-]?\d+))?\}", include, text)
    values = {
        "d": d.isoformat(),
        "yyyy": f"{d.year:04d}",
        "mm": f"{d.month:02d}",
        "dd": f"{d.day:02d}",
        "start": s.isoformat(),
        "end": e.isoformat(),
        **_DEFAULTS,
        **options,
    }
    for key, value in values.items():
        text = text.replace("{" + key + "}", value)
    return text


# Options of the statements and their defaults.
_DEFAULTS: dict[str, str] = {}
