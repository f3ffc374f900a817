"""Strict JSON parsing with VARIANT, which distinguishes numbers, strings, nulls and missing values."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    concat,
    concat_ws,
    encode,
    format_string,
    from_json,
    get,
    is_variant_null,
    length,
    lit,
    lower,
    ltrim,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    split,
    substring,
    substring_index,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    zip_with,
)

# Non-object elements become null, so array positions are preserved.
_OBJECT_ARRAY_SCHEMA = "array<map<string,variant>>"
_END_SENTINEL = "end of the JSON text 5f0c"

# Spark's parser rejects the entire document if any string exceeds 20 million characters.
LONGEST_STRING = 19_000_000
_PLACEHOLDER_KEY = "too_large_string"

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_SURROGATE_PAIR_PATTERN = r"\\u[dD][89abAB]..\\u[dD][c-fC-F].."
# Matches up to a million characters of string content without splitting an escape sequence.
_STRING_CHUNK_PATTERN = (
    rf"(?s)(?:[^\\]{{1,1000}}+|{_SURROGATE_PAIR_PATTERN}|\\u....|\\.){{1,1000}}+"
)
# Matches through the next comma or colon outside a string literal.
_UP_TO_SEPARATOR_PATTERN = rf'\G(?:{_STRING_PATTERN}|[^",:]++)*+[,:]'
# Matches a Unicode escape, a short escape, a run of printable ASCII, or any other single character.
_JSON_FRAGMENT_PATTERN = r"(?s)\\u.{4}|\\.|[ -\[\]-~]++|."


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value` through a Spark lambda to avoid recomputing an expensive value at each reference."""
    return get(transform(F.array(value), func), 0)


def parse_json_document(text: Column | str) -> Column:
    """Parse text as a VARIANT. Return null unless it is exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is
    parsed as the first element of an array whose second element must be a sentinel.
    Strings longer than `LONGEST_STRING` are replaced with placeholders that `decode_json_string` resolves.
    """
    parsed = try_parse_json(
        concat(lit("["), _replace_oversized_strings(text), lit(f',"{_END_SENTINEL}"]'))
    )

    def unwrap_if_valid(pair: Column) -> Column:
        sentinel = try_variant_get(pair, "$[1]", "string")
        return when(sentinel == _END_SENTINEL, try_variant_get(pair, "$[0]", "variant"))

    return evaluate_once(parsed, unwrap_if_valid)


def placeholder_index(value: Column) -> Column:
    """Return the index of the string literal that a placeholder replaced, or null for any other value."""
    return try_variant_get(value, f"$.{_PLACEHOLDER_KEY}", "int")


def decode_json_string(value: Column, text: Column | str) -> Column:
    """Like `json_string` for a value from `parse_json_document(text)`, but also decode oversized strings in chunks."""
    literal = get(
        regexp_extract_all(text, lit(_STRING_PATTERN), 0), placeholder_index(value)
    )
    content = evaluate_once(
        literal, lambda quoted: substring(quoted, 2, length(quoted) - 2)
    )
    chunks_json = concat(
        lit('["'), regexp_replace(content, _STRING_CHUNK_PATTERN, '$0","'), lit('"]')
    )
    decoded = array_join(from_json(chunks_json, "array<string>"), "")
    return when(placeholder_index(value).isNull(), json_string(value)).otherwise(
        decoded
    )


def _replace_oversized_strings(text: Column | str) -> Column:
    def replace_if_oversized(literal: Column, index: Column) -> Column:
        placeholder = format_string(f'{{"{_PLACEHOLDER_KEY}":%d}}', index)
        return when(length(literal) > LONGEST_STRING, placeholder).otherwise(literal)

    strings = transform(
        regexp_extract_all(text, lit(_STRING_PATTERN), 0), replace_if_oversized
    )
    rejoined = array_join(
        zip_with(
            split(text, _STRING_PATTERN), strings, lambda a, b: concat_ws("", a, b)
        ),
        "",
    )
    is_oversized = octet_length(text) > LONGEST_STRING
    return coalesce(when(is_oversized, rejoined), text)


def is_json_array(text: Column) -> Column:
    """Check whether the text is exactly one JSON array, without extracting its elements."""
    return (
        ltrim(text, lit(" \t\n\r")).startswith("[")
        & parse_json_document(text).isNotNull()
    )


def json_objects(value: Column | str) -> Column:
    """Convert a JSON array to an array of maps, with null for non-object elements. Return null for a non-array."""
    return try_variant_get(value, "$", _OBJECT_ARRAY_SCHEMA)


def json_member(value: Column | str, name: str) -> Column:
    return try_variant_get(value, f"$.{name}", "variant")


def json_type(value: Column) -> Column:
    """Return the JSON type name: 'null', 'boolean', 'number', 'string', 'array' or 'object'."""
    sql_type = substring_index(schema_of_variant(value), "<", 1)
    return (
        when(is_variant_null(value), "null")
        .when(sql_type.isin("STRING", "ARRAY", "OBJECT", "BOOLEAN"), lower(sql_type))
        .when(value.isNotNull(), "number")
    )


def json_string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_int(value: Column) -> Column:
    """Return the value if it is an integer literal that fits in 32 bits, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def json_number(value: Column) -> Column:
    """Return the value as a double if it is a JSON number, otherwise null."""
    return when(
        schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast("double"),
    )


def json_is_true(value: Column) -> Column:
    return to_json(value).eqNullSafe("true")


def json_text(value: Column) -> Column:
    """Serialize to compact JSON with sorted keys. Return null for JSON null or a missing value."""
    return when(~is_variant_null(value), to_json(value))


def null_if_empty(text: Column | str) -> Column:
    return nullif(text, lit(""))


def distinct_member_strings(array: Column, name: str) -> Column:
    """Return the distinct non-empty string values of field `name` across the objects in a JSON array."""
    strings = transform(json_objects(array), lambda element: json_string(element[name]))
    return array_except(strings, F.array(lit(""), lit(None)))


def add_separator_spaces(compact: Column) -> Column:
    """Add a space after each comma and colon outside string literals in compact JSON."""
    return regexp_replace(compact, _UP_TO_SEPARATOR_PATTERN, "$0 ")


def escape_lossy_json_values(text: Column) -> Column:
    """Escape values that VARIANT would alter: integers of over 38 digits and lone surrogates.

    Both are prefixed with two unassigned code points that sort like surrogates. `canonical_json` unescapes them.
    """
    big_int = r"-?[1-9][0-9]{38,}+(?![.eE]|\s*+:)"
    surrogate = r"u[dD](?=[89a-fA-F])"
    rules = (
        (
            "[0-9]{39}",
            rf'\G((?:{_STRING_PATTERN}|[^"0-9-]++|(?!{big_int})[0-9.eE+-]++)*+)({big_int})',
            r'$1"\\ud7ff\\ud7fd$2"',
        ),
        (
            surrogate,
            rf"(?s)\G((?:[^\\]++|{_SURROGATE_PAIR_PATTERN}|\\(?!{surrogate}).)*+)\\u.",
            r"$1\\ud7ff\\ud7fe\\ue",
        ),
    )
    for guard_pattern, pattern, replacement in rules:
        text = when(
            text.rlike(guard_pattern), regexp_replace(text, pattern, replacement)
        ).otherwise(text)
    return text


def canonical_json(compact: Column) -> Column:
    """Canonicalize `json_text` output: ASCII only, spaces after separators, and keys in code point order."""

    def escape_non_ascii(fragment: Column) -> Column:
        utf16 = lower(F.hex(encode(fragment, "UTF-16BE")))
        return (
            when(fragment.startswith("\\u"), lower(fragment))
            .when(fragment.rlike("^[ -~]"), fragment)
            .otherwise(regexp_replace(utf16, "....", r"\\u$0"))
        )

    fragments = regexp_extract_all(
        add_separator_spaces(sort_keys_by_code_point(compact)),
        lit(_JSON_FRAGMENT_PATTERN),
        0,
    )
    integers_restored = regexp_replace(
        array_join(transform(fragments, escape_non_ascii), ""),
        r'"\\ud7ff\\ud7fd(-?\d+)"',
        "$1",
    )
    return regexp_replace(integers_restored, r"\\ud7ff\\ud7fe\\ue", r"\\ud")


def sort_keys_by_code_point(compact: Column) -> Column:
    """Sort the keys in `json_text` output by code point, in the rare cases where the order can differ.

    VARIANT sorts keys by UTF-16 code unit, which puts surrogate pairs before U+E000 to U+FFFF. Affected
    documents are re-sorted with those characters temporarily prefixed by U+D7FF, just below the surrogates.
    """
    prefix = chr(0xD7FF)
    affected_chars = f"[{prefix}-{chr(0xFFFF)}]"
    sorted_json = to_json(
        try_parse_json(regexp_replace(compact, affected_chars, f"{prefix}$0"))
    )
    needs_sorting = (octet_length(compact) > length(compact)) & compact.rlike(
        affected_chars
    )
    return coalesce(
        when(needs_sorting, regexp_replace(sorted_json, f"{prefix}(.)", "$1")), compact
    )
