"""Text expressions: ids held as text, codes, lists and date labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+$"


def parse_long(col: Column) -> Column:
    """Integer read from text after trimming: optional sign and digits, leading zeros allowed.

    Anything else, and values outside the 64-bit range, give NULL.
    """
    t = F.trim(col)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def normalized_code(col: Column) -> Column:
    """Codes such as ``Auto`` or ``cad `` compared trimmed and upper-cased."""
    return F.upper(F.trim(col))


def map_codes(col: Column, mapping: dict[str, str], default: str = "") -> Column:
    """Look a code up in ``mapping`` after normalising it; unknown and NULL give ``default``."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), normalized_code(col)), F.lit(default))


def prefix_before(col: Column, delimiter: str = "_") -> Column:
    """Text before the first ``delimiter``; without one, the value minus trailing spaces."""
    return F.when(F.instr(col, delimiter) > 0, F.substring_index(col, delimiter, 1)).otherwise(F.rtrim(col))


def split_list(col: Column, sep: str = ",") -> Column:
    """Split a delimited list; one empty item after a trailing separator is dropped."""
    parts = F.split(col, _regex_escape(sep), -1)
    return F.when(col.endswith(sep), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def _regex_escape(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in sep)


def format_date(col: Column, style: str) -> Column:
    """Date labels of the exports.

    ``mmddyyyy``: ``09302020`` (document numbers); ``slash_et``: ``2020/09/30 ET``
    (card sheets); ``yyyymmdd``: ``20200930`` (file names).
    """
    patterns = {"mmddyyyy": "MMddyyyy", "slash_et": "yyyy/MM/dd' ET'", "yyyymmdd": "yyyyMMdd"}
    return F.date_format(col, patterns[style])
