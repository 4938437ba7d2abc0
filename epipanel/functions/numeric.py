"""Numeric column expressions: lenient number parsing, rounding and guarded rates.

Everything here builds plain Catalyst expressions; nothing calls back into
Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from number text before parsing.
_BLANKS = " \t\n\r\f\u000b"
# The sum of two such numbers, or twice one, is still a long.
_HALF_LONG = 2**62 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_text(c: Column | str) -> Column:
    """Number text with surrounding white space removed."""
    return F.btrim(_col(c).cast("string"), F.lit(_BLANKS))


def _is_decimal_number(text: Column, value: Column) -> Column:
    """Whether trimmed ``text`` (whose double cast is ``value``) is a plain decimal number.

    The double cast also accepts ``NaN``, ``Infinity``, hexadecimal and a
    trailing ``d``/``f`` type letter; requiring the last character to be a
    digit or a point, and no ``x``, leaves exactly the decimal forms
    (``12``, ``-3``, ``12.0``, ``.5``, ``1e3``) without a regular expression.
    """
    last = F.substring(text, -1, 1)
    return value.isNotNull() & last.isin(*"0123456789.") & ~text.contains("x") & ~text.contains("X")


def double_from_text(text: Column, value: Column) -> Column:
    """Double from trimmed number text and its double cast (see :func:`parse_double`)."""
    return F.when(_is_decimal_number(text, value), value)


def long_from_text(text: Column, value: Column) -> Column:
    """Long from trimmed number text and its double cast (see :func:`parse_long`).

    Text of at most 15 characters has at most 15 significant digits, so its
    double is exact enough to tell an integral value (``12.0``, ``1e3``)
    from a fractional one and holds any such integer exactly. In longer text, and
    where an exponent makes the double 0, the digits themselves say whether a
    fraction is left.
    """
    short = F.when(value == F.floor(value), value.try_cast("long"))
    parts = F.split(F.lower(text), "e")
    digits = F.replace(parts[0], F.lit("."), F.lit(""))
    held = F.rtrim(digits, F.lit("0"))
    places = F.when(text.contains("."), F.length(F.substring_index(parts[0], ".", -1))).otherwise(F.lit(0))
    shift = F.coalesce(F.get(parts, F.lit(1)).try_cast("int"), F.lit(0))
    whole = held.isin("", "+", "-") | (places - shift <= F.length(digits) - F.length(held))
    wide = F.when(whole, text.try_cast("decimal(38,0)").try_cast("long"))
    exact = (F.length(text) <= 15) & ((value != 0) | ~F.lower(text).contains("e"))
    return F.when(_is_decimal_number(text, value), F.when(exact, short).otherwise(wide))


def _read_once(c: Column | str, read) -> Column:
    """``read(text, value)`` of a column's trimmed number text and its double cast.

    As arguments of a function both are computed once per row, however often ``read``
    and later filters use them, and the generated code stays small enough to be compiled.
    """
    # The cast ignores surrounding white space itself.
    value = _col(c).cast("string").try_cast("double")
    return F.get(F.zip_with(F.array(number_text(c)), F.array(value), read), F.lit(0))


def _is_digit(text: Column, position: int) -> Column:
    return F.substring(text, position, 1).between("0", "9")


def parse_double(c: Column | str) -> Column:
    """Text to double; blank, NaN, n/a or any other non-number text gives NULL.

    Text that ends in a digit and has no ``x`` is a decimal number or none, so it is
    cast at once; only the rest takes the longer way of :func:`double_from_text`.
    """
    text = _col(c).cast("string")
    plain = _is_digit(text, -1) & ~text.contains("x") & ~text.contains("X")
    return F.when(plain, text.try_cast("double")).when(text.isNotNull(), _read_once(text, double_from_text))


def parse_long(c: Column | str) -> Column:
    """Text to long; like :func:`parse_double`, and a nonzero fraction gives NULL.

    So ``12.0`` gives 12, ``1e3`` gives 1000 and ``12.5`` gives NULL; values
    outside the long range give NULL. Digits alone, or followed by ``.0``, are cast
    at once; only the rest takes the longer way of :func:`long_from_text`.
    """
    text = _col(c).cast("string")
    # A sign or digit first and a digit last: no white space, of which the casts ignore different kinds.
    starts = text.between("+", ":")
    with_point = starts & text.endswith(".0") & _is_digit(text, -3)
    digits = starts & _is_digit(text, -1) & ~text.contains(".") & ~text.contains("e") & ~text.contains("E")
    return (
        F.when(with_point, F.substring(text, F.lit(1), F.length(text) - 2).try_cast("long"))
        .when(digits, text.try_cast("long"))
        .when(text.isNotNull(), _read_once(text, long_from_text))
    )


def round_half_away(c: Column | str, digits: int) -> Column:
    """Round a double to ``digits`` places, halves away from zero.

    ``sign(x) * floor(|x| * 10^d + 0.5) / 10^d`` is plain IEEE arithmetic, so
    it gives the same bits in any engine that evaluates it; ``+ 0.0`` turns a
    negative zero into zero.
    """
    x = _col(c).cast("double")
    scale = float(10**digits)
    return F.signum(x) * F.floor(F.abs(x) * scale + F.lit(0.5)) / F.lit(scale) + F.lit(0.0)


def exact_ratio(num: Column | str, den: Column | str, multiplier: int, digits: int) -> Column:
    """``num * multiplier / den`` for whole numbers, rounded exactly, halves away from zero.

    The quotient is computed in integer decimal arithmetic, so no binary
    rounding happens before the final rounding. NULL unless ``den > 0``.
    """
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    scale = 10**digits
    # |n| * m / d rounded half up at k places is floor(top / bottom) with
    # top = 2 * |n| * m * 10^k + d and bottom = 2 * d.
    factor = 2 * multiplier * scale

    def of_any_size(size: Column, den: Column) -> Column:
        top, bottom = size * F.lit(factor) + den, den * F.lit(2)
        # Decimal division rounds its last place, which can lift the floor by one
        # just below a whole number; the product check takes that back.
        guess = F.floor(top / bottom)
        return F.when(guess * bottom > top, guess - F.lit(1)).otherwise(guess).cast("double")

    # Where top and bottom fit into longs, whole-number division gives the same many times faster.
    # The decimals of the rest are worked out in a function, which keeps the generated code small.
    fits = (F.abs(n) <= F.lit(_HALF_LONG // factor)) & (d <= F.lit(_HALF_LONG))
    short_den = d.try_cast("long")
    short = F.call_function("div", F.abs(n.try_cast("long")) * F.lit(factor).cast("long") + short_den, short_den * F.lit(2).cast("long"))
    quotient = F.when(fits, short.cast("double")).otherwise(F.get(F.zip_with(F.array(F.abs(n)), F.array(d), of_any_size), F.lit(0)))
    return F.when((d > 0) & n.isNotNull(), F.signum(n) * (quotient / F.lit(float(scale))) + F.lit(0.0))


def exact_mean(c: Column | str, places: int, input_places: int = 14) -> Column:
    """Mean of a column, rounded half away from zero to ``places``, computed exactly.

    Values are read as decimals with ``input_places`` places (exact for
    stored values with fewer places), so the result does not depend on the
    order in which partitions are summed, even for a mean that is exactly
    halfway between two rounded values.
    """
    return F.round(F.avg(_col(c).cast(f"decimal(28,{input_places})")), places).cast("double")


def per_unit_rate(num: Column | str, den: Column | str, multiplier: float, digits: int) -> Column:
    """``num / den * multiplier`` on doubles, rounded; NULL when ``den`` is 0 or NULL."""
    quotient = F.try_divide(_col(num).cast("double"), F.nullif(_col(den).cast("double"), F.lit(0.0)))
    return round_half_away(quotient * F.lit(float(multiplier)), digits)


def compound_growth_pct(ratio: Column | str, steps: int) -> Column:
    """Compound per-step growth in percent of an end/start ``ratio`` over ``steps`` steps."""
    return (F.pow(_col(ratio), F.lit(1.0 / steps)) - F.lit(1.0)) * F.lit(100.0)


def clip_below(c: Column | str, lower: int = 0) -> Column:
    """Values below ``lower`` become ``lower``; NULL stays NULL (``greatest`` would skip it)."""
    x = _col(c)
    return F.when(x < lower, F.lit(lower).cast("long")).otherwise(x)


def fill_and_floor(c: Column | str, default: int = 0, floor: int = 0) -> Column:
    """NULL becomes ``default``, then values below ``floor`` are raised to it."""
    return F.greatest(F.coalesce(_col(c), F.lit(default).cast("long")), F.lit(floor).cast("long"))
