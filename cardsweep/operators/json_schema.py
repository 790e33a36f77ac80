"""Which members a column of JSON text holds, with their types."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsweep.session import share_library

TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "number"}


def _unique_members(pairs: list[tuple[str, object]]) -> dict[str, object]:
    members = dict(pairs)
    if len(members) < len(pairs):
        raise ValueError("an object names a member twice")
    return members


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


#: Numbers are read for their kind alone, so their size does not matter.
_DECODER = json.JSONDecoder(object_pairs_hook=_unique_members, parse_int=lambda _: 0, parse_float=lambda _: 0.0,
                            parse_constant=_no_constant)


def member_types(text: str) -> set[tuple[str, str]]:
    """The distinct (path, type) pairs of one strict JSON text; ``("$", "invalid")`` for any other text."""
    try:
        waiting = [("$", _DECODER.decode(text))]
    except (ValueError, RecursionError):  # nesting beyond the parser's depth counts as invalid
        return {("$", "invalid")}
    found = set()
    while waiting:
        path, value = waiting.pop()
        found.add((path, TYPES[type(value)]))
        if isinstance(value, dict):
            waiting += [(f"{path}.{name}", member) for name, member in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}[]", element) for element in value]
    return found


def json_members(df: DataFrame, col: str) -> DataFrame:
    """Columns path, type and row_count: the rows of ``df`` whose JSON text in ``col`` has such a value.

    ``$`` is the whole text, ``.name`` a member and ``[]`` the elements of an
    array.  A row counts once per path and type.  Rows without text are left
    out.  Spark's own JSON functions merge equal numbers of different kinds
    and accept repeated members, so texts are read with Python's parser.
    """
    share_library(df.sparkSession)

    @F.arrow_udf("array<struct<path string, type string>>")
    def members(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([[{"path": path.encode("utf-8", "replace").decode(), "type": kind}
                             for path, kind in member_types(text)] for text in texts.to_pylist()],
                           pa.list_(pa.struct([("path", pa.string()), ("type", pa.string())])))

    return (df.where(F.col(col).isNotNull()).select(F.explode(members(F.col(col))).alias("_m"))
            .groupBy("_m.path", "_m.type").agg(F.count(F.lit(1)).alias("row_count")))
