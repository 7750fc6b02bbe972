"""Strict conversions between CSV fields and typed values. Malformed input never raises an error.

Spark's casts also accept ``1d``, ``0x1p3``, ``Infinity`` and ``2024-1-2``, and its CSV reader applies
a single schema by position, so files with differing layouts are parsed with these expressions instead.
"""

_FIELD_AND_COMMA = r'((?:[^,"]++|"[^"]*+")*+),'
_DECIMAL = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_PLAIN_INTEGER = r"\A-?+\d{1,18}+(?:\.0*+)?+\z"
_ISO_DAY = r"\A(?!0000)\d{4}-\d\d-\d\d"


def split_fields(line: str) -> str:
    """Split a CSV line into fields, preserving quotes. Return null if the quotes are unbalanced."""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN regexp_count({line}, '"') % 2 = 0
        THEN regexp_extract_all(concat({line}, ','), r'{_FIELD_AND_COMMA}')
    END"""


def unquote(field: str) -> str:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    unescaped = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""if(startswith({field}, '"') AND endswith({field}, '"'), {unescaped}, {field})"""


def parse(text: str, sql_type: str) -> str:
    """Parse a field as ``sql_type``, returning null if it is empty or invalid for that type."""
    match sql_type:
        case "double":
            return f"if({text} RLIKE r'{_DECIMAL}', try_cast({text} AS double), NULL)"
        case "bigint":
            return _parse_integer(text)
        case "date":
            # The first ten characters are the local trading date, regardless of any UTC offset that follows.
            return f"if({text} RLIKE r'{_ISO_DAY}', try_cast(left({text}, 10) AS date), NULL)"
        case _:
            return f"try_cast(nullif({text}, '') AS {sql_type})"


def render(value: str, sql_type: str) -> str:
    """Format a value as a full-precision CSV field, quoting only when needed. Null becomes an empty field."""
    if sql_type == "string":
        quoted = f"""concat('"', replace({value}, '"', '""'), '"')"""
        value = rf"""if({value} RLIKE r'[",\r\n]', {quoted}, {value})"""
    return f"coalesce(string({value}), '')"


def _parse_integer(text: str) -> str:
    """Parse any 64-bit integer without precision loss, including forms such as ``12.0`` or ``1.2e3``."""
    digits = f"trim(BOTH '0' FROM regexp_replace({text}, '[eE].*|[^0-9]', ''))"
    decimal_value = f"try_cast({text} AS decimal(38, 19))"
    return f"""CASE
        WHEN {text} RLIKE r'{_PLAIN_INTEGER}' THEN bigint(substring_index({text}, '.', 1))
        WHEN NOT {text} RLIKE r'{_DECIMAL}' THEN NULL
        WHEN {digits} = '' THEN 0
        WHEN length({digits}) > 19 OR abs(double({text})) NOT BETWEEN 1 AND 1e19 THEN NULL
        WHEN {decimal_value} % 1 = 0 THEN try_cast({decimal_value} AS bigint)
    END"""
