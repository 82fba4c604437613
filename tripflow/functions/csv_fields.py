"""Regular expressions and SQL expression builders for validating and parsing CSV fields.

Spark's CSV reader and casts are permissive: they trim, accept ``1e3`` or ``NaN``, and repair
broken quotes. Malformed lines must be quarantined instead. The patterns do all the validation,
including leap years and integer ranges, so a match guarantees that a line is safe to cast.
"""

from __future__ import annotations

from collections.abc import Sequence


def _bounded_digits_pattern(limit: str) -> str:
    """Build a regex for numbers that have as many digits as ``limit`` and do not exceed it."""
    if not limit:
        return ""
    first, rest = int(limit[0]), limit[1:]
    lower_branch = rf"[0-{first - 1}]\d{{{len(rest)}}}|" if first else ""
    return f"(?:{lower_branch}{first}{_bounded_digits_pattern(rest)})"


# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_ANY_FIELD = rf'(?:"{_QUOTED_CONTENT}"|[^",]*+)'

_NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)"
_INTEGER = rf"(?:[+-]?+(?=\d)0*+(?:\d{{0,18}}+(?!\d)|{_bounded_digits_pattern(str(2**63 - 1))})|-0*+{2**63})"
_DAY_OF_ANY_YEAR = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_DAY = rf"(?:\d\d{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)-02-29"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

_VALUE_PATTERNS = {
    "bigint": rf"(?:{_INTEGER}(?:\.0*+)?+|[+-]?+\.0++)",
    "double": _NUMBER,
    "timestamp_ntz": rf"(?:(?!0000)\d{{4}}-(?:{_DAY_OF_ANY_YEAR})|{_LEAP_DAY}) {_TIME_OF_DAY}",
}

# Fast path for the most common valid formats. Lines that use them match several times faster.
_COMMON_TIMESTAMP = rf"20\d\d-(?:{_DAY_OF_ANY_YEAR}) {_TIME_OF_DAY}"
_COMMON_FIELD_PATTERNS = {
    "bigint": r"\d{0,18}+(?:\.0)?+",
    "double": r"\d*+\.?+\d*+(?<!\.)",
    "timestamp_ntz": f'(?:{_COMMON_TIMESTAMP}|"{_COMMON_TIMESTAMP}")',
}
_FIELD_PATTERNS = {
    dtype: f'(?:{pattern}|"(?:{pattern})?+")?+'
    for dtype, pattern in _VALUE_PATTERNS.items()
}


def is_valid_record(line: str, field_types: Sequence[str]) -> str:
    """Check that a line has exactly the expected fields, each empty or valid for its type."""
    fast_match, general_match = (
        _full_match(
            line, ",".join(patterns.get(dtype, _ANY_FIELD) for dtype in field_types)
        )
        for patterns in (_COMMON_FIELD_PATTERNS, _FIELD_PATTERNS)
    )
    return f"({fast_match} OR {general_match})"


def has_valid_quoting(line: str) -> str:
    pattern = f"{_ANY_FIELD}(?:,{_ANY_FIELD})*+"
    return f"""(NOT contains({line}, '"') OR {_full_match(line, pattern)})"""


def split_fields(line: str) -> str:
    """Split a line with valid quoting into fields, stripping their enclosing quotes."""
    field_pattern = rf'"?+((?<="){_QUOTED_CONTENT}|[^",]*+)"?+,'
    quoted_split = f"regexp_extract_all(concat({line}, ','), r'{field_pattern}')"
    return f"""IF(contains({line}, '"'), {quoted_split}, split({line}, ','))"""


def matches_type(field: str, type_expr: str) -> str:
    """Check that a parsed field is empty or valid for the type ``type_expr`` evaluates to."""
    cases = " ".join(
        f"WHEN '{dtype}' THEN {_full_match(field, p)}"
        for dtype, p in _VALUE_PATTERNS.items()
    )
    return f"({field} = '' OR CASE {type_expr} {cases} ELSE true END)"


def cast_field(field: str, data_type: str) -> str:
    """Cast a parsed field to ``data_type``. The field must be non-empty and already validated."""
    if data_type == "string":
        return f"""replace({field}, '""', '"')"""
    decimal_expr = f"CAST({field} AS decimal(19,0))"
    return f"CAST({decimal_expr if data_type == 'bigint' else field} AS {data_type})"


def infer_field_type(field: str) -> str:
    """Infer the narrowest type of a parsed field from its format, so ``2.0`` is a double."""
    # Cheap checks run first so that most fields are matched against only one short pattern.
    is_integer = " OR ".join(
        _full_match(field, pattern) for pattern in (r"\d{1,18}+", _INTEGER)
    )
    return (
        f"CASE WHEN contains({field}, ':') "
        f"THEN IF({_full_match(field, _VALUE_PATTERNS['timestamp_ntz'])}, 'timestamp_ntz', 'string') "
        f"WHEN NOT contains({field}, '.') AND ({is_integer}) THEN 'bigint' "
        f"WHEN {_full_match(field, _NUMBER)} THEN 'double' ELSE 'string' END"
    )


def _full_match(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A{pattern}\z'"
