"""JSON document expressions built on Spark's VARIANT type.

A body is parsed once with ``try_parse_json`` (NULL when it is not valid JSON)
and fields are then read from the binary variant.  Feed values are
union-shaped (an array or a lone object; a scalar or a one-element array), so
type tests come first and typed extraction second.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelake.functions.text import _col


#: What Spark's JSON reader accepts beyond JSON itself.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def valid_text(body: Column | str) -> Column:
    """The body itself, NULL when it is not valid JSON.

    The reader stops after the first value, so text after it would pass.  Inside
    brackets and as a member of an object, only a single whole value parses.
    Repeated keys are valid, whatever the session's settings.
    """
    text = _col(body)
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _STRICT)
    member = F.from_json(F.concat(F.lit('{"b":'), text, F.lit("}")), "b string, _bad string",
                         {**_STRICT, "columnNameOfCorruptRecord": "_bad"})
    return F.when((F.size(listed) == 1) & member["_bad"].isNull(), text)


def parse(body: Column | str) -> Column:
    """The body as a VARIANT, NULL when it is not valid JSON."""
    return F.try_parse_json(valid_text(body))


def objects_of(text: Column, entry_type: str) -> Column:
    """The objects of a JSON array as structs of ``entry_type``; a lone object is one.

    Elements of other kinds are left out.  The typed reader gives NULL for an
    array that holds one, and only then is the array taken apart.  A VARIANT tells
    objects from texts that look like one, but may refuse repeated keys; then each
    element is read by itself.
    """
    typed = F.from_json(text, f"array<{entry_type}>")
    elements = F.filter(F.try_variant_get(F.try_parse_json(text), "$", "array<variant>"), is_object)
    apart = F.transform(elements, lambda e: F.try_variant_get(e, "$", entry_type))
    listed = F.when(top_level_char(text) == "[", F.from_json(text, "array<string>"))
    one_by_one = F.transform(F.filter(listed, lambda e: top_level_char(e) == "{"), lambda e: F.from_json(e, entry_type))
    return F.filter(F.coalesce(typed, apart, one_by_one), lambda e: e.isNotNull())


def top_level_char(body: Column | str) -> Column:
    """First non-blank character of a JSON text: '{' object, '[' array."""
    return F.regexp_extract(_col(body), r"^[ \t\r\n]*(.)", 1)


def is_object(v: Column) -> Column:
    """True when the VARIANT holds a JSON object."""
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def is_array(v: Column) -> Column:
    """True when the VARIANT holds a JSON array."""
    return F.try_variant_get(v, "$", "array<variant>").isNotNull()


def is_string(v: Column) -> Column:
    """True when the VARIANT holds a JSON string (false for NULL)."""
    return F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False))


def field(v: Column, path: str) -> Column:
    """A sub-value as VARIANT (SQL NULL when the path is absent)."""
    return F.try_variant_get(v, path, "variant")


def text_or_first(v: Column) -> Column:
    """A scalar as text; an array gives its first element as text, NULL when empty."""
    return F.when(is_array(v), F.try_variant_get(v, "$[0]", "string")) \
        .otherwise(F.try_variant_get(v, "$", "string"))


def string_value(v: Column) -> Column:
    """The value when it is a JSON string, else NULL (numbers, arrays, null, absent)."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def key_segment(key: Column | str, name: str) -> Column:
    """Value of the ``name=`` segment of a store key, NULL when the key has none."""
    return F.nullif(F.regexp_extract(_col(key), rf"(?:^|/){name}=([^/]*)", 1), F.lit(""))
