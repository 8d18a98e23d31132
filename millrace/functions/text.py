"""Text normalisation rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_white(text) -> Column:
    """Trim Unicode white space at both ends."""
    return F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", "")


def sql_fingerprint(sql) -> Column:
    """Normalised statement text: block comments removed, lower case, runs of white
    space collapsed to one space, trimmed.  Line comments and other characters stay."""
    s = F.regexp_replace(_col(sql), r"(?s)/\*.*?\*/", "")
    s = F.lower(s)
    s = F.regexp_replace(s, r"\s+", " ")
    return F.trim(s)


# A table name as written in a statement: letters, digits, _, $, dots and double quotes.
_TABLE = r'([a-z0-9_$."]+)'
# Statement heads that write the table named next.
_WRITE_HEAD = (r'^(?:insert (?:into|overwrite)(?: table)?'
               r'|create (?:or replace )?(?:temp(?:orary)? )?table(?: if not exists)?)')
# Calls and comparisons that may hold FROM without naming a table.
_FROM_CALLS = r'(?:extract|substring|trim|overlay) ?\([^()]*\)|\bdistinct from '
# Tables named in one go: "a, b x, c as y".
_TABLES = f'({_TABLE[1:-1]}(?:(?: as)?(?: [a-z0-9_$]+)? ?, ?{_TABLE[1:-1]})*)'
# Names that WITH gives to queries of the statement itself.
_NAMED_QUERY = r'(?:\bwith (?:recursive )?|\) ?, ?)([a-z0-9_$"]+) ?(?:\([^()]*\) ?)?as ?\('


def sql_code(sql) -> Column:
    """Statement text without comments: block and line comments removed, lower case,
    runs of white space collapsed to one space, trimmed."""
    s = F.regexp_replace(_col(sql), r"(?s)/\*.*?\*/", " ")
    s = F.regexp_replace(s, r"--[^\n]*", " ")
    s = F.lower(s)
    s = F.regexp_replace(s, r"\s+", " ")
    return F.trim(s)


def _unquote(name: Column) -> Column:
    return F.regexp_replace(name, '"', "")


def written_table(code) -> Column:
    """The table an INSERT ... or CREATE TABLE ... statement writes, else null.

    ``code`` is statement text as :func:`sql_code` returns it.
    """
    name = _unquote(F.regexp_extract(_col(code), _WRITE_HEAD + " " + _TABLE, 1))
    return F.when(name != "", name)


def read_tables(code) -> Column:
    """Distinct tables a statement reads: names after FROM (also several with commas) and
    JOIN, without those that its WITH defines, and the model table of CREATE TABLE ... LIKE.
    ``code`` is text as :func:`sql_code` returns it."""
    body = F.regexp_replace(_col(code), _FROM_CALLS, " ")
    lists = F.regexp_extract_all(body, F.lit(r"\b(?:from|join) " + _TABLES), 1)
    named = F.transform(F.flatten(F.transform(lists, lambda part: F.split(part, " ?, ?"))),
                        lambda name: F.regexp_extract(name, "^" + _TABLE, 1))
    own = F.regexp_extract_all(body, F.lit(_NAMED_QUERY), 1)
    like = F.regexp_extract(body, _WRITE_HEAD + " " + _TABLE + " like " + _TABLE, 2)
    names = F.concat(named, F.when(like != "", F.array(like)).otherwise(F.array()))
    return F.array_except(F.transform(names, _unquote), F.transform(own, _unquote))
