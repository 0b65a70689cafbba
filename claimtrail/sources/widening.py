"""Lossless type widening: find the narrowest type that exactly represents every value of the input types."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    ByteType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StringType,
    TimestampNTZType,
    VarcharType,
)

# Maximum decimal digits of each integral type, and the digits each floating-point type can represent exactly.
_INTEGRAL_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
_EXACT_DIGITS = {FloatType(): 7, DoubleType(): 15}
_MAX_PRECISION = 38
_TEXT_TYPES = (StringType, VarcharType, CharType)


def find_widest_type(dtypes: Iterable[DataType]) -> DataType | None:
    """Return the lossless common type of `dtypes`, or None if there is none. Input order does not matter.

    Integers widen to larger integers, decimals, or floating-point types that represent them exactly. Decimals use the
    maximum integer digits and scale. Dates widen to TimestampNTZ. Non-string types never widen to strings. NullType
    widens to any type and is also the result for empty input.
    """
    dtypes = set(dtypes) - {NullType()}
    if len(dtypes) <= 1:
        return next(iter(dtypes), NullType())
    if all(isinstance(dtype, _TEXT_TYPES) for dtype in dtypes):
        return StringType()
    if dtypes == {DateType(), TimestampNTZType()}:
        return TimestampNTZType()
    if all(isinstance(dtype, ArrayType) for dtype in dtypes):
        element_type = find_widest_type(dtype.elementType for dtype in dtypes)
        return None if element_type is None else ArrayType(element_type)
    return _find_widest_numeric_type(dtypes)


def _find_widest_numeric_type(dtypes: set[DataType]) -> DataType | None:
    non_integral = dtypes - _INTEGRAL_DIGITS.keys()
    if not non_integral:
        return max(dtypes, key=_INTEGRAL_DIGITS.get)
    digits = max(_INTEGRAL_DIGITS.get(dtype, 0) for dtype in dtypes)
    if non_integral <= _EXACT_DIGITS.keys():
        digits = max(digits, *map(_EXACT_DIGITS.get, non_integral))
        return next(
            (
                dtype
                for dtype, exact_digits in _EXACT_DIGITS.items()
                if exact_digits >= digits
            ),
            None,
        )
    if all(isinstance(dtype, DecimalType) for dtype in non_integral):
        scale = max(dtype.scale for dtype in non_integral)
        precision = scale + max(
            digits, *(dtype.precision - dtype.scale for dtype in non_integral)
        )
        return DecimalType(precision, scale) if precision <= _MAX_PRECISION else None
    return None
