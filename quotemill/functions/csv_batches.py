"""Vectorized CSV parsing and formatting for batches of lines on the executors.

Computed doubles have up to 17 digits, and Spark casts those several times more slowly than Arrow.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_NOT_FINITE = {"inf": "Infinity", "-inf": "-Infinity", "nan": "NaN"}


def split_lines(lines: pa.Array) -> pa.ListArray:
    """Split CSV lines into fields, preserving quotes. Each line must have balanced quotes."""
    if not pc.any(pc.match_substring_regex(lines, '"')).as_py():
        return pc.split_pattern(lines, ",")
    delimited = pc.replace_substring_regex(
        pc.binary_join_element_wise(lines, "", ","), r'((?:[^,"]|"[^"]*")*),', "\\1\n"
    )
    return pc.split_pattern(pc.utf8_slice_codeunits(delimited, 0, -1), "\n")


def field_at(fields: pa.ListArray, indices: np.ndarray | int) -> pa.Array:
    """Return each line's field at the given zero-based index, or null if it is empty or out of range."""
    offsets = fields.offsets.to_numpy()
    is_missing = (indices < 0) | (indices >= np.diff(offsets))
    flat_indices = np.where(is_missing, 0, offsets[:-1] + indices)
    strings = fields.values.take(pa.array(flat_indices, mask=is_missing))
    is_empty = pc.equal(strings, "")
    return pc.if_else(is_empty, None, strings) if is_empty.true_count else strings


def unquoted(fields: pa.Array) -> pa.Array:
    """Strip the enclosing quotes from quoted fields and unescape their doubled quotes."""
    is_quoted = pc.and_(pc.starts_with(fields, '"'), pc.ends_with(fields, '"'))
    if not is_quoted.true_count:
        return fields
    return pc.if_else(
        is_quoted,
        pc.replace_substring(pc.utf8_slice_codeunits(fields, 1, -1), '""', '"'),
        fields,
    )


def parse_doubles(strings: pa.Array) -> pa.Array:
    """Parse strings as doubles, returning null for anything that is not a finite decimal number."""
    try:
        values = strings.cast(pa.float64())
    except pa.ArrowInvalid:
        is_decimal = pc.match_substring_regex(
            strings, r"\A *[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *\z"
        )
        values = pc.ascii_trim(pc.if_else(is_decimal, strings, None), " +").cast(
            pa.float64()
        )
    return pc.if_else(pc.is_finite(values), values, None)


def join_fields(records: pa.StructArray) -> pa.Array:
    """Join each struct's strings (verbatim) and lists of doubles into a CSV line. Null structs yield null."""
    columns = []
    for column in records.flatten():
        if pa.types.is_list(column.type):
            column = pc.binary_join(
                pa.ListArray.from_arrays(
                    column.offsets, _render_doubles(column.values)
                ),
                ",",
            )
        columns.append(column.cast(pa.string()))
    return pc.binary_join_element_wise(*columns, ",")


def _render_doubles(values: pa.Array) -> pa.Array:
    """Format doubles as shortest round-trip strings in Spark's cast notation. Nulls become empty strings."""
    numbers = values.fill_null(0.5).to_numpy()
    strings = values.cast(pa.string())
    is_fixed_point = (numbers == 0) | (np.abs(numbers) >= 1e-3) & (
        np.abs(numbers) < 1e7
    )
    if (is_integral := is_fixed_point & (numbers == np.floor(numbers))).any():
        strings = pc.if_else(
            is_integral, pc.binary_join_element_wise(strings, "0", "."), strings
        )
    if not is_fixed_point.all():
        strings = pc.replace_with_mask(
            strings,
            ~is_fixed_point,
            pa.array(map(_format_scientific, numbers[~is_fixed_point]), pa.string()),
        )
    return strings.fill_null("")


def _format_scientific(number: float) -> str:
    text = np.format_float_scientific(number, trim="0", exp_digits=1)
    return _NOT_FINITE.get(text) or text.replace("+", "").upper()
