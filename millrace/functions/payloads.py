"""Status of raw API response bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def body_parses(body) -> Column:
    """True when the body is one complete JSON object and nothing else (a truncated body
    isn't, nor is one with text after the object)."""
    alone = F.json_array_length(F.concat(F.lit("["), _col(body), F.lit("]"))) == 1
    return F.json_object_keys(_col(body)).isNotNull() & F.coalesce(alone, F.lit(False))


def body_has_data(body) -> Column:
    """True when the body's ``data`` member is present and not null."""
    return F.get_json_object(_col(body), "$.data").isNotNull()


def payload_status(body) -> Column:
    """'good', 'error' or 'unparsable' for a raw API body.

    unparsable: not a complete JSON object; error: parses, but code is not 0 or
    data is missing; good otherwise.
    """
    b = _col(body)
    code = F.get_json_object(b, "$.code").try_cast("bigint")
    good = code.isNotNull() & (code == 0) & body_has_data(b)
    return (F.when(~body_parses(b), F.lit("unparsable"))
            .when(good, F.lit("good"))
            .otherwise(F.lit("error")))
