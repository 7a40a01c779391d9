"""Strict JSON-object parsing of request bodies and model replies, and fence removal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.text import col_of, unicode_trim

# A Markdown code fence around a whole reply: ``` or ```json (lower case), a line feed,
# the inner text, a line feed and ``` at the very end.
FENCE = r"(?s)^```(?:json)?\n(.*?)\n```$"

# Stands behind a text while it is parsed, to show that the text ended where it should.
END_MARK = "end of the parsed text"

INTEGER_VARIANTS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def json_object(text: Column | str) -> Column:
    """The text parsed as a VARIANT when it is exactly one standard JSON object, else null.

    The text is parsed as the first of two array elements, the other one being a fixed mark, so
    trailing prose, a second value, an early bracket or truncation make it invalid; arrays, scalars, null, single quotes and empty text are rejected too.
    The parse appears once in the expression, so it is evaluated once per row."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), col_of(text), F.lit(f',"{END_MARK}"]')))
    return F.transform(F.array(wrapped), _single_object)[0]


def _single_object(wrapped: Column) -> Column:
    first = F.variant_get(wrapped, "$[0]", "variant")
    one_object = (
        F.schema_of_variant(first).startswith("OBJECT")
        & (F.try_variant_get(wrapped, "$[1]", "string") == END_MARK)
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    )
    return F.when(one_object, first)


def with_json_object(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Adds `out_col`: the `json_object` of `text_col`, as its own column so later
    expressions refer to it instead of repeating the parse. An object may repeat a name, whose
    last value counts; Spark has a session setting for that, which is switched on here."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df.withColumn(out_col, json_object(text_col))


def _typed(obj: Column, field: str, keep, as_type: str) -> Column:
    """A field of a VARIANT object cast to `as_type` when keep(type name) holds, else null;
    the field is looked up once."""
    value = F.try_variant_get(obj, f"$.{field}", "variant")
    return F.transform(
        F.array(value), lambda v: F.when(keep(F.schema_of_variant(v)), F.try_variant_get(v, "$", as_type))
    )[0]


def string_or_number(obj: Column, field: str) -> Column:
    """A field's string value as is, or a number's decimal text (1e3 is 1000); null for other
    types."""
    text = _typed(
        obj,
        field,
        lambda kind: (kind == "STRING") | kind.isin(*INTEGER_VARIANTS) | kind.startswith("DECIMAL"),
        "string",
    )
    # Numbers written with an exponent are read as binary fractions.
    scientific = _typed(obj, field, lambda kind: kind.isin("FLOAT", "DOUBLE"), "double")
    plain = F.regexp_replace(scientific.try_cast("decimal(38,12)").cast("string"), r"\.?0+$", "")
    return F.coalesce(text, plain, scientific.cast("string"))


def string_field(obj: Column, field: str) -> Column:
    """A field's value when it is a JSON string, else null."""
    return _typed(obj, field, lambda kind: kind == "STRING", "string")


def int_field(obj: Column, field: str) -> Column:
    """A field's value when it is a JSON integer that fits INT, else null (no range check)."""
    return _typed(obj, field, lambda kind: kind.isin(*INTEGER_VARIANTS), "int")


def unfence(reply: Column | str) -> Column:
    """Trim a reply; if a whole-reply ``` or ```json fence wraps it, keep the inner text,
    trimmed again. Other fences (```JSON, no line feeds) are left as they are."""
    trimmed = unicode_trim(reply)
    return unicode_trim(F.regexp_replace(trimmed, FENCE, "$1"))
