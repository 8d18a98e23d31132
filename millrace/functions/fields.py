"""Fields of JSON texts, with the types their values arrive in."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


class _Members(tuple):
    """The (name, value) pairs of an object; unlike a dict, they keep repeated names."""


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


# Only the kind of a number matters, so its digits are never converted.
_DECODER = json.JSONDecoder(object_pairs_hook=_Members, parse_int=lambda _: 0, parse_float=lambda _: 0.0,
                            parse_constant=_refuse)
_KINDS = {_Members: "object", list: "array", str: "string", bool: "boolean", type(None): "null",
          int: "integer", float: "decimal"}


def fields_of(text: str | None) -> set[tuple[str, str]]:
    """Each (path, type) in a JSON text once; none unless the text is one complete JSON value.

    ``$`` is the whole text, ``.name`` a member and ``[]`` any element. Half a surrogate pair in a
    name can't be stored and becomes ``?``. Texts nested deeper than Python's JSON reader allows
    (thousands of levels) count as incomplete.
    """
    try:
        todo = [("$", _DECODER.decode(text or ""))]
    except (ValueError, RecursionError):
        return set()
    found = set()
    while todo:
        path, value = todo.pop()
        found.add((path.encode("utf-8", "replace").decode(), _KINDS[type(value)]))
        if isinstance(value, _Members):
            todo += [(f"{path}.{name}", member) for name, member in value]
        elif isinstance(value, list):
            todo += [(f"{path}[]", element) for element in value]
    return found


_FIELDS = T.ArrayType(T.StructType([T.StructField("path", T.StringType()), T.StructField("type", T.StringType())]))


@F.pandas_udf(_FIELDS)
def json_fields(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: [{"path": path, "type": kind} for path, kind in fields_of(text)])
