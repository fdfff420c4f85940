"""Parse lines, CSV fields, numbers, timestamps and JSON from text. Malformed input returns null instead of raising."""

from coilwatch.functions.literals import bind, string
from coilwatch.functions.numeric import finite_or_null

# An ASCII decimal with optional sign, exponent and padding. Possessive quantifiers prevent backtracking.
NUMBER_PATTERN = r" *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+"

_BYTE_ORDER_MARK = string("\ufeff")
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r" [0-9]{2}:[0-9]{2}:[0-9]{2}"
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_STRICT_JSON = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'bad')"""


def full_match(text: str, pattern: str) -> str:
    """Check whether the pattern matches the entire string."""
    anchored_pattern = string(rf"\A(?:{pattern})\z")
    return f"({text} RLIKE {anchored_pattern})"


def strip_byte_order_mark(text: str) -> str:
    return f"IF(startswith({text}, {_BYTE_ORDER_MARK}), substring({text}, 2), {text})"


def lines(text: str) -> str:
    """Split text into lines, preserving order and dropping lines that are empty or contain only spaces."""
    return rf"filter(split(replace({strip_byte_order_mark(text)}, '\r\n', '\n'), '\n'), l -> trim(l) != '')"


def split_csv_line(line: str) -> str:
    """Split a CSV line into fields. Double-quoted fields may contain commas and escaped (doubled) quotes."""
    field_pattern = string(f"({_QUOTED_PATTERN}|[^,]*+),")
    unquoted = f"""IF({full_match("c", _QUOTED_PATTERN)}, replace(substring(c, 2, length(c) - 2), '""', '"'), c)"""
    quote_aware_split = f"transform(regexp_extract_all(concat({line}, ','), {field_pattern}, 1), c -> {unquoted})"
    return f"""IF(contains({line}, '"'), {quote_aware_split}, split({line}, ','))"""


def number(text: str) -> str:
    """Parse text as a finite number. A plain cast would also accept 'NaN', '1d' and hexadecimal."""
    return f"IF({full_match(text, NUMBER_PATTERN)}, {finite_or_null(f'try_cast({text} AS DOUBLE)')}, NULL)"


def timestamp(text: str, allow_date: bool = False) -> str:
    """Parse a valid timestamp in strict yyyy-MM-dd HH:mm:ss format. With `allow_date`, a bare date means midnight."""
    pattern = f"{_DATE_PATTERN}(?:{_TIME_PATTERN}){'?' if allow_date else ''}"
    return f"IF({full_match(text, pattern)}, try_cast({text} AS TIMESTAMP_NTZ), NULL)"


def title_case(text: str) -> str:
    """Capitalize each sequence of letters. The built-in `initcap` only treats spaces as word boundaries."""
    tokens = f"regexp_extract_all({text}, {string(r'\p{L}+|\P{L}+')}, 0)"
    return f"array_join(transform({tokens}, r -> concat(upper(left(r, 1)), lower(substring(r, 2)))), '')"


def parse_json_strict(text: str, schema: str) -> str:
    """Parse text as a single JSON value, returning null if it is malformed or does not fully match the schema.

    Plain `from_json` returns partial results and ignores trailing content. Wrapping the value in an envelope object
    exposes partial results as corrupt records and allows only a comma or closing brace after the value. Neither can
    follow the element of a single-element array, so text that passes both checks has no trailing content.
    """
    body = strip_byte_order_mark(text)
    envelope = f"""concat('{{"value":', {body}, '}}')"""
    parsed = f"from_json({envelope}, {string(f'value {schema}, bad STRING')}, {_STRICT_JSON})"
    is_single_value = f"json_array_length(concat('[', {body}, ']')) = 1"
    return bind(
        "envelope",
        parsed,
        f"IF(envelope.bad IS NULL AND {is_single_value}, envelope.value, NULL)",
    )


def is_json_list(text: str) -> str:
    return rf"{text} RLIKE '\\A\\uFEFF?\\s*+\\['"


def json_type(variant: str) -> str:
    """Return the top-level type of a variant, such as 'STRING', 'ARRAY' or 'OBJECT'."""
    return f"substring_index(schema_of_variant({variant}), '<', 1)"


def is_flat_json(json_object: str) -> str:
    """Check whether a map of variants is non-null and contains no nested arrays or objects."""
    is_nested = f"{json_type('v')} IN ('ARRAY', 'OBJECT')"
    return f"({json_object} IS NOT NULL AND NOT exists(map_values({json_object}), v -> {is_nested}))"


def deduplicate_by_key(entries: str) -> str:
    """Deduplicate an array of (key, value) structs, keeping the last entry per key and sorting by key."""
    sorted_entries = f"sort_array(transform({entries}, (e, i) -> struct(e.key AS key, i AS place, e.value AS value)))"
    return bind(
        "ordered",
        sorted_entries,
        "filter(ordered, (e, i) -> NOT e.key <=> get(ordered, i + 1).key)",
    )
