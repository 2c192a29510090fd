"""Strict JSON validation and serialization using Spark's built-in parser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# By default, the parser treats long strings, long numbers and deep nesting as malformed.
_UNLIMITED_OPTIONS = dict.fromkeys(
    ("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)
)
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **_UNLIMITED_OPTIONS,
}
_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    "ignoreNullFields": "false",
}


def decode_utf8(value: Column) -> Column:
    """Decode bytes as UTF-8, returning null if invalid."""
    return F.try_validate_utf8(value.cast("string"))


def parse_json(text: Column | str, schema: DataType | str) -> Column:
    """Parse the fields in ``schema`` from a JSON string, regardless of the size of other fields."""
    return F.from_json(text, schema, _STRICT_OPTIONS)


def is_json(text: Column) -> Column:
    """Return whether the text is exactly one well-formed JSON value. Never returns null.

    Only a single value is valid both as the contents of an array and as an object member's value.
    """
    as_elements = F.concat(F.lit('{"":['), text, F.lit("]}"))
    as_member = F.concat(F.lit('{"":'), text, F.lit("}"))
    return is_json_object(text) | (
        is_json_object(as_elements) & is_json_object(as_member)
    )


def is_json_object(text: Column) -> Column:
    """Return whether the text is exactly one well-formed JSON object. Never returns null.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is wrapped
    in an array that ends with a sentinel holding the text's hash. The sentinel is the second
    element only if the entire text was parsed as one value.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit("["), text, F.lit(',{"end of text":'), sentinel, F.lit("}]")
    )
    parsed = parse_json(
        F.when(text.rlike(r"\A\s*\{"), wrapped), "array<struct<`end of text`:string>>"
    )
    return F.slice(parsed["end of text"], 2, 2).eqNullSafe(F.array(sentinel))


def is_string_member(text: Column, name: str, value: Column) -> Column:
    """Return whether member ``name`` of a well-formed object, parsed by Spark as ``value``, is a JSON string.

    Spark reads any JSON value as a string. To resolve ambiguous cases, every string in the object is given a
    suffix that no other JSON type can end with.
    """
    suffixed = parse_json(
        F.regexp_replace(text, r'("(?:[^"\\]++|\\.)*+)"', '$1_"'), f"`{name}_` string"
    )
    return ~value.rlike(r"\A(?:[{\[]|(?:[-+.0-9eE]+|true|false)\z)") | suffixed[
        f"{name}_"
    ].endswith("_")


def to_json_object(*fields: Column | str, **options: str) -> Column:
    """Serialize the fields as a JSON object, preserving nulls and writing timestamps in UTC."""
    return F.to_json(F.struct(*fields), {**_WRITE_OPTIONS, **options})
