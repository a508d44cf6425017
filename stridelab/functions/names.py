"""Column expressions over file paths, names and headers.

All of them are native Spark expressions, so they stay inside whole-stage
code generation instead of crossing into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stridelab.config import ACTIVITY_TOKENS, SIDE_TOKENS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path) -> Column:
    """Text after the last '/', or the whole path when it has none."""
    return F.substring_index(_col(path), "/", -1)


def directory(path) -> Column:
    """Text before the last '/', or '' when the path has none."""
    p = _col(path)
    return F.when(F.instr(p, "/") > 0, F.regexp_extract(p, r"^([\s\S]*)/[^/]*$", 1)).otherwise(F.lit(""))


def recording_name(path) -> Column:
    """Recording key of a path: its file name without the last extension.

    'a.csv' -> 'a', 'a.b.csv' -> 'a.b', 'a.csv.gz' -> 'a.csv', 'abcd' -> 'abcd'.
    Case, spaces and non-ASCII letters are kept as they are.
    """
    return F.regexp_replace(file_name(path), r"\.[^.]*\z", "")


def header_names(header) -> Column:
    """Header split at commas, each name trimmed of spaces and a leading
    byte-order mark, with the short form 'aT' read as 'atotal'."""
    names = F.split(_col(header), ",", -1)
    cleaned = F.transform(names, lambda n: F.regexp_replace(n, r"^[ \uFEFF]+|[ ]+$", ""))
    return F.transform(cleaned, lambda n: F.when(n == "aT", F.lit("atotal")).otherwise(n))


def activity_tokens(recording) -> Column:
    """Array of the activity tokens occurring (case-sensitively) in a name."""
    r = _col(recording)
    return F.filter(F.array(*[F.when(r.contains(t), F.lit(t)) for t in ACTIVITY_TOKENS]),
                    lambda x: x.isNotNull())


def side_tokens(recording) -> Column:
    """Array of the capital side letters occurring in a name."""
    r = _col(recording)
    return F.filter(F.array(*[F.when(r.contains(t), F.lit(t)) for t in SIDE_TOKENS]),
                    lambda x: x.isNotNull())
