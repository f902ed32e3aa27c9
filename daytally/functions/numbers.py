"""Number parsing and formatting with the rounding rules of the source scripts.

The scripts round the exact binary value of a double, ties to even, so 0.35
becomes 0.3.  Spark's ``round`` and ``bround`` round the decimal text instead
(0.35 becomes 0.4), while ``format_number`` formats the binary value with
HALF_EVEN, which is what these helpers build on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from daytally.functions.text import col_, strip_ws

# A finite decimal number with an optional exponent: what float() accepts,
# minus NaN, infinities and digit-group underscores.
FINITE_NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A number as two decimals, before and behind the point, whose sums are exact and
# leave room for 10^10 rows; `huge` is the number itself when it is too large for them.
PARTS = ("whole", "part", "huge")


def to_double(c: Column | str) -> Column:
    """The text as a double when it is a finite decimal number, else NULL.

    A number beyond a double's range (``1e400``) counts as not finite."""
    s = strip_ws(c)
    number = F.when(s.rlike(FINITE_NUMBER_RE), s.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def exact_parts(number: Column | str) -> list[Column]:
    """A finite number, as text or double, in the columns ``PARTS``.

    Below 10^10 it keeps 27 decimals, below 10^28 ten.  Larger numbers are
    doubles, and their sums are as exact as those of doubles.  Sum each column
    by itself and put the sums together with :func:`total_of`.
    """
    text = col_(number).cast("string")
    fine, coarse = text.try_cast("decimal(37,27)"), text.try_cast("decimal(38,10)")
    part = F.coalesce(fine % 1, coarse % 1).cast("decimal(27,27)")
    whole = F.coalesce((fine - fine % 1).cast("decimal(28,0)"), (coarse - coarse % 1).cast("decimal(28,0)"))
    columns = (whole, part, F.when(coarse.isNull(), text.try_cast("double")))
    return [c.alias(name) for c, name in zip(columns, PARTS)]


def _decimals(whole: Column | str, part: Column | str) -> list[Column]:
    """The total of both sums: exact below 10^9, and with nine decimals for others."""
    whole, part = col_(whole), col_(part)
    return [whole.try_cast("decimal(9,0)") + part, whole.try_cast("decimal(28,0)") + part.cast("decimal(19,9)")]


def total_of(whole: Column | str, part: Column | str, huge: Column | str) -> Column:
    """The double nearest to the total of the summed ``PARTS``."""
    exact = F.coalesce(*[d.cast("double") for d in _decimals(whole, part)], col_(whole).cast("double"), F.lit(0.0))
    return exact + F.coalesce(huge, F.lit(0.0))


def whole_total(whole: Column | str, part: Column | str, huge: Column | str) -> Column:
    """The total as a whole number, half to even on the exact value; NULL beyond 64 bits."""
    return F.when(col_(huge).isNull(), F.coalesce(*[F.bround(d, 0).try_cast("long") for d in _decimals(whole, part)]))


def whole_mean(
    whole: Column | str, part: Column | str, huge: Column | str, count: Column | str, total: Column | str | None = None
) -> Column:
    """The mean over ``count`` as a whole number, half to even; NULL beyond 64 bits.

    Next to the middle of two whole numbers, where a double could mislead, the exact sums decide.
    ``total`` is what :func:`total_of` gives, where a column has it already: the mean is used several times.
    """
    mean = (total_of(whole, part, huge) if total is None else col_(total)) / col_(count)
    below = F.floor(mean)
    # twice the total against twice what it would be in the middle
    over = (col_(whole) * 2 - (below * 2 + 1) * col_(count)).cast("decimal(10,0)") + (col_(part) + col_(part))
    decided = F.when(over == 0, below + F.pmod(below, F.lit(2))).otherwise(below + (over > 0).cast("long"))
    close = (F.abs(mean) < 1e9) & (F.abs(mean - below - 0.5) < 1e-3)
    return F.when(close, decided).otherwise(F.rint(mean).try_cast("long"))


def fixed(c: Column | str, digits: int) -> Column:
    """Text with ``digits`` decimals and no grouping, rounding the binary value
    ties to even (Python's ``'%.Nf' % x``)."""
    return F.regexp_replace(F.format_number(col_(c), digits), ",", "")


def grouped(c: Column | str, digits: int) -> Column:
    """Like :func:`fixed` but with comma thousands grouping (Python ``'{:,.Nf}'``)."""
    return F.format_number(col_(c), digits)


def round_binary(c: Column | str, digits: int) -> Column:
    """Python's ``round(x, digits)`` for a double: half to even on the binary value."""
    return fixed(c, digits).try_cast("double")


def float_text(c: Column | str) -> Column:
    """Shortest text that reads back as the same double, with at least one
    decimal digit (Python's ``repr`` of a float, e.g. ``60.25`` and ``61.0``).

    Spark writes doubles like Java, which switches to ``1.0E7`` style outside
    [1e-3, 1e7); those are rewritten with Python's thresholds (positional for
    1e-4 <= |x| < 1e16, else ``1.5e-05`` / ``1e+16``).
    """
    s = col_(c).cast("string")
    sci = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(s, sci, 1)
    frac = F.regexp_replace(F.regexp_extract(s, sci, 3), "0+$", "")
    digits = F.concat(F.regexp_extract(s, sci, 2), frac)
    exp = F.regexp_extract(s, sci, 4).try_cast("int")
    ndig = F.length(digits)
    # positional layout for exponents Python prints without 'e'
    pos_big = F.when(
        ndig <= exp + 1,
        F.concat(digits, F.repeat(F.lit("0"), exp + 1 - ndig), F.lit(".0")),
    ).otherwise(
        F.concat(F.substring(digits, F.lit(1), exp + 1), F.lit("."), F.substring(digits, exp + 2, F.lit(1 << 20)))
    )
    pos_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    mantissa = F.when(F.length(frac) > 0, F.concat(F.regexp_extract(s, sci, 2), F.lit("."), frac)).otherwise(
        F.regexp_extract(s, sci, 2)
    )
    exp_txt = F.concat(
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")), F.lpad(F.abs(exp).cast("string"), 2, "0")
    )
    scientific = F.concat(mantissa, F.lit("e"), exp_txt)
    body = (
        F.when((exp >= 16) | (exp < -4), scientific)
        .when(exp >= 0, pos_big)
        .otherwise(pos_small)
    )
    return F.when(s.rlike(sci), F.concat(sign, body)).otherwise(s)
