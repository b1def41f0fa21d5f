"""Strict JSON parsing with Spark's built-in parser.

``from_json`` alone is too permissive for quarantine checks: it ignores content after the first
value, and it does not distinguish ``7`` from ``"7"`` or a null from a missing key. These
expressions address both limitations without leaving the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}

_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"

# Matches a number, boolean, array or object that has been read as a string.
_NON_STRING_PATTERN = rf'\A(?:[\[{{"]|(?:true|false|{_NUMBER_PATTERN})\z)'

# Matches a member whose value may contain a number that the parser would reformat.
_NORMALIZABLE_VALUE_PATTERN = r'"\s*:\s*(?:\[|-0|-?[0-9]+[.eE])'
# Captures the text before the next numeric value outside a string, and the number itself.
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-])*+)({_NUMBER_PATTERN})(?=\s*[,}}\]])'
)


def _parse_single_value(
    document: Column, value_type: str, original: Column | None = None
) -> Column:
    """Parse exactly one JSON value into a one-element ``value_type`` array; otherwise return null.

    The document is parsed inside an array, between two sentinels. They are the first and third
    elements only if the document contains exactly one value. A document cannot spoof a sentinel,
    because it would have to contain its own hash, or that of the ``original`` it was derived from.
    """
    digest = F.xxhash64(document if original is None else original).cast("string")
    sentinel = F.concat(F.lit('{"_seal":'), digest, F.lit("}"))
    wrapped = F.concat(
        F.lit('{"values":['),
        F.concat_ws(",", sentinel, document, sentinel),
        F.lit("]}"),
    )
    parsed = F.from_json(
        wrapped, f"values array<{value_type}>, _corrupt string", _STRICT_JSON_OPTIONS
    )

    def unwrap_value(result: Column) -> Column:
        values = result["values"]
        first_matches, last_matches = (
            F.get(values, index).cast("string").contains(digest) for index in (0, 2)
        )
        is_valid = (
            result["_corrupt"].isNull()
            & (F.size(values) == 3)
            & first_matches
            & last_matches
        )
        return F.when(is_valid, F.slice(values, 2, 1))

    return F.transform(F.array(parsed), unwrap_value)[0]


def parse_strict_object(document: Column, keys: Sequence[str]) -> Column:
    """Extract the top-level ``keys`` of a single JSON object as strings; otherwise return null.

    Duplicate keys resolve to the last value. Non-string values are returned as JSON text. The
    parser would round and reformat decimals, so numbers are temporarily quoted and wrapped in
    markers.
    """
    field_names = (*keys, "_seal")
    object_type = f"struct<{','.join(f'`{name}`:string' for name in field_names)}>"
    start_marker, end_marker = (
        F.format_string(fmt, F.md5(document)) for fmt in ("<%s:", ":%s>")
    )
    quote = F.lit('"')
    replacement = F.concat(F.lit('$1"'), start_marker, F.lit("$2"), end_marker, quote)
    needs_markers = (
        document.rlike(_NORMALIZABLE_VALUE_PATTERN) if keys else F.lit(False)
    )

    def strip_markers(fields: Column) -> Column:
        pattern = F.concat(
            quote, F.lit("?"), start_marker, F.lit("|"), end_marker, quote, F.lit("?")
        )
        cleaned = F.struct(
            *(
                F.regexp_replace(fields[n], pattern, F.lit("")).alias(n)
                for n in field_names
            )
        )
        return F.when(needs_markers & fields.isNotNull(), cleaned).otherwise(fields)

    marked = F.when(
        needs_markers,
        F.regexp_replace(document, F.lit(_NEXT_NUMBER_PATTERN), replacement),
    )
    parsed = _parse_single_value(
        marked.otherwise(document), object_type, original=document
    )
    return F.get(F.transform(parsed, strip_markers), 0)


def is_single_json_value(document: Column) -> Column:
    """Check whether the document is exactly one strict JSON value of any type. Never null."""
    return _parse_single_value(document, "string").isNotNull()


def _parse_tagged_members(document: Column) -> Column:
    """Parse an object's members in order, prefixing every key and string value with a space.

    The space added after a closing quote is insignificant whitespace, so only strings get a prefix.
    """
    return F.from_json(
        F.replace(document, F.lit('"'), F.lit('" ')),
        "map<string,string>",
        _STRICT_JSON_OPTIONS,
    )


def _tagged_value_type(value: Column) -> Column:
    return (
        F.when(value.isNull(), "NULL")
        .when(value.startswith(" "), "STRING")
        .when(value.startswith("["), "ARRAY")
        .when(value.startswith("{"), "OBJECT")
        .when(value.isin("true", "false"), "BOOLEAN")
        .otherwise("NUMBER")
    )


def member_types(document: Column) -> Column:
    """Return the JSON types of an object's top-level values, in ``json_object_keys`` order."""
    return F.transform(
        F.map_values(_parse_tagged_members(document)), _tagged_value_type
    )


def member_type(document: Column, key: str, parsed_value: Column) -> Column:
    """Return the JSON type of the last top-level value for ``key``, or null if the key is missing.

    ``parsed_value`` is that value, already parsed as a string. The document is reparsed only when
    the string's type is ambiguous.
    """
    members = F.filter(
        F.map_entries(_parse_tagged_members(document)), lambda m: m["key"] == f" {key}"
    )
    types = F.transform(members, lambda member: _tagged_value_type(member["value"]))
    return F.when(~parsed_value.rlike(_NON_STRING_PATTERN), "STRING").otherwise(
        F.try_element_at(types, F.lit(-1))
    )
