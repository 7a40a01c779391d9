"""CSV text held in a string column, split into records and fields with built-in regular
expressions: comma separated, double-quote quoting with doubled quotes inside, line feeds
allowed inside quotes, LF or CRLF line ends, blank lines skipped."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidings.functions.text import col_of

# What a bare field holds: anything up to a comma or line end. A quote is an ordinary character
# there, and so is a carriage return inside a line.
_BARE = r"[^,\r\n]*+(?:\r(?!\n|\z)[^,\r\n]*+)*+"
# A field that starts with a quote runs to its closing quote (doubled quotes and line ends
# inside); text between that and the next comma belongs to it too.
_QUOTED = r'"(?:[^"]++|"")*+"' + _BARE
_FIELD = f'(?:{_QUOTED}|(?!"){_BARE})'
# A quote that is never closed takes the rest of the text, so nothing is skipped.
_OPEN = r'"(?:[^"]++|"")*+\z'
_ANY_FIELD = f"(?:{_FIELD}|{_OPEN})"
# One record with its line end: CRLF, LF or the end of the text.
RECORD = f"{_ANY_FIELD}(?:,{_ANY_FIELD})*+" + r"(?:\r?\n|\r?\z)"
# The first record that isn't a blank line, without its line end.
FIRST_RECORD = r"(?!\r?\n|\r?\z)" + f"{_ANY_FIELD}(?:,{_ANY_FIELD})*+"
# Each field of one record after a comma is put in front of the record, captured in group 1.
# Every match starts with its comma, so no match is empty and no separator is skipped.
FIELD_AFTER_COMMA = f",({_ANY_FIELD})"
# A quoted field's inside and what follows its closing quote.
QUOTED_PARTS = r'(?s)^"((?:[^"]++|"")*+)"?(.*)\z'

# Whole-field values the loader reads as null, quoted or not: the default null markers of
# the pandas CSV reader, plus the empty string.
NULL_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]


def records(body: Column | str) -> Column:
    """Non-blank records of a CSV text, line ends removed, header included."""
    found = F.regexp_extract_all(col_of(body), F.lit(RECORD), 0)
    stripped = F.transform(found, lambda r: F.regexp_replace(r, r"(?:\r?\n|\r)\z", ""))
    return F.filter(stripped, lambda r: r != F.lit(""))


def first_record(body: Column | str) -> Column:
    """The header of a CSV text; null if there is none."""
    return F.regexp_substr(col_of(body), F.lit(FIRST_RECORD))


def unquote(field: Column) -> Column:
    """A quoted field without its quotes and with doubled quotes undone; bare fields as is."""
    inner = F.replace(F.regexp_extract(field, QUOTED_PARTS, 1), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'), F.concat(inner, F.regexp_extract(field, QUOTED_PARTS, 2))
    ).otherwise(field)


def fields(record: Column) -> Column:
    """The unquoted fields of one record."""
    prefixed = F.concat(F.lit(","), record)
    return F.transform(F.regexp_extract_all(prefixed, F.lit(FIELD_AFTER_COMMA), 1), unquote)


def null_tokens_to_null(value: Column) -> Column:
    return F.when(~value.isin(*NULL_TOKENS), value)
