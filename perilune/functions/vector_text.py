"""Parsing for the ephemeris service's text format: comma-separated state vectors between two markers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    contains,
    instr,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    try_to_timestamp,
    when,
)

from perilune.functions.json_values import (
    evaluate_once,
    parse_json_document,
    json_member,
    decode_json_string,
)

# Markers the service uses to delimit the state vector table and to report a rejected request.
BLOCK_START = "$$SOE"
BLOCK_END = "$$EOE"
INPUT_ERROR_MARKER = "INPUT ERROR"

# State vector fields: Julian date, calendar time, three position components and three velocity components.
_JULIAN_DATE_PATTERN = r"[0-9]++\.[0-9]++"
_CALENDAR_TIME_PATTERN = r"A\.D\.\s*+[0-9]{4}-[A-Za-z]{3}-[0-9]{2}\s++[0-9:.]++"
_STATE_VALUE_PATTERN = r"[+-]?+[0-9.]++E[+-][0-9]++"
_FIELD_PATTERNS = (
    _JULIAN_DATE_PATTERN,
    _CALENDAR_TIME_PATTERN,
    *[_STATE_VALUE_PATTERN] * 6,
)
_LINE_PATTERN = r"(?U)\A\s*+" + r"\s*+,\s*+".join(_FIELD_PATTERNS) + r"\s*+,?\s*+\z"


def response_text(body: Column | str) -> Column:
    """Extract the string field `result` from a JSON object body, falling back to the raw body."""
    result = json_member(parse_json_document(body), "result")
    return coalesce(
        evaluate_once(result, lambda value: decode_json_string(value, body)), body
    )


def extract_block_lines(text: Column | str) -> Column:
    """Extract the lines between the first start marker and the first end marker.

    Return null if either marker is missing or the end marker comes first.
    """
    head = substring_index(text, BLOCK_END, 1)
    block = substr(head, instr(text, BLOCK_START) + len(BLOCK_START))
    # Normalize line endings: splitting on a literal character is several times faster than on a regex.
    for line_ending in ("\r\n", "\r"):
        block = replace(block, lit(line_ending), lit("\n"))
    return when(
        contains(text, lit(BLOCK_END)) & head.contains(BLOCK_START), split(block, "\n")
    )


def is_blank(line: Column) -> Column:
    return ~line.rlike(r"(?U)\S")


def split_line_fields(line: Column) -> Column:
    """Split a line into fields, leaving only whitespace that casts ignore. Return null for a malformed line."""
    ascii_line = when(octet_length(line) == length(line), line).otherwise(
        _remove_whitespace(line)
    )
    return when(line.rlike(_LINE_PATTERN), split(ascii_line, ","))


def parse_calendar_time(field: Column) -> Column:
    """Parse the time field from `split_line_fields` as a UTC timestamp. Return null if it is invalid."""
    utc_string = concat(_remove_whitespace(field), lit("Z"))
    return when(
        ~field.contains("0000-"),
        try_to_timestamp(utc_string, lit("'A.D.'yyyy-MMM-ddHH:mm:ss.SSSSSSX")),
    )


def _remove_whitespace(text: Column) -> Column:
    return regexp_replace(text, r"(?U)\s++", "")
