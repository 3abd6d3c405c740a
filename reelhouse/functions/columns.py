"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() and the White_Space property
# know it: ASCII controls tab..carriage return, NEL, and every separator (Z*).
UNICODE_SPACE_CLASS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"

# Space separators only (Unicode category Zs): no tabs, no line breaks.
SPACE_SEPARATOR_CLASS = r"\p{Zs}"

# Text a CSV field may hold to mean "missing".
MISSING_MARKERS = ["", "NA", "nan", "N/A", "null"]

# Winner texts that are decided by exact match after strip and lower-case.
WINNER_TRUE_WORDS = ["true", "1", "yes", "y"]
WINNER_FALSE_WORDS = ["false", "0", "no", "n", ""]
# Fragments that make any other winner text count as a win.
WINNER_TRUE_FRAGMENTS = ["true", "win", "1"]


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs included)."""
    pattern = f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$"
    return F.regexp_replace(col_of(c), pattern, "")


def strip_space_separators(c: str | Column) -> Column:
    """Remove leading and trailing space separators (Zs), keeping tabs."""
    pattern = f"^{SPACE_SEPARATOR_CLASS}+|{SPACE_SEPARATOR_CLASS}+$"
    return F.regexp_replace(col_of(c), pattern, "")


def title_key(c: str | Column) -> Column:
    """Matching key of a film title: lower case, outer white space removed."""
    return strip_unicode(F.lower(col_of(c)))


def winner_flag(c: str | Column) -> Column:
    """Loose 0/1 reading of a free-text winner field.

    After stripping and lower-casing: exact true words give 1, exact false
    words (and NULL) give 0, and any other text gives 1 when it contains one
    of the true fragments.
    """
    s = F.lower(strip_unicode(F.col(c).cast("string") if isinstance(c, str) else c.cast("string")))
    has_fragment = None
    for frag in WINNER_TRUE_FRAGMENTS:
        test = s.contains(frag)
        has_fragment = test if has_fragment is None else (has_fragment | test)
    return (
        F.when(s.isNull(), F.lit(0))
        .when(s.isin(*WINNER_TRUE_WORDS), F.lit(1))
        .when(s.isin(*WINNER_FALSE_WORDS), F.lit(0))
        .when(has_fragment, F.lit(1))
        .otherwise(F.lit(0))
        .cast("int")
    )


def boolean_flag(c: str | Column) -> Column:
    """1 when a boolean is true, else 0 (NULL included)."""
    return F.when(col_of(c), F.lit(1)).otherwise(F.lit(0)).cast("int")


def tenths(c: str | Column) -> Column:
    """A decimal(2,1) rating as an exact integer number of tenths."""
    return (col_of(c) * 10).cast("long")


def exact_floor_div(a: Column, b: Column) -> Column:
    """floor(a / b) for a non-negative long a and positive long b, exactly."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def half_up_fraction(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """numerator / denominator rounded half away from zero to ``places`` decimals.

    Both arguments are non-negative integers.  Integer arithmetic avoids the
    double rounding of ``round(avg(x), 2)``; the result is a double, NULL when
    the denominator is 0 or NULL.
    """
    scale = 10 ** places
    num = numerator.cast("long") * F.lit(2 * scale) + denominator.cast("long")
    den = denominator.cast("long") * F.lit(2)
    return F.when(denominator > 0,
                  exact_floor_div(num, den).cast("double") / F.lit(float(scale)))


def mean_rating_2dp(rating: str | Column) -> Column:
    """Aggregate: mean of a decimal(2,1) rating, rounded half up to 2 places."""
    r = col_of(rating)
    # mean = tenths / (10 n), so round(mean, 2) = half_up(tenths, 10 n)
    return half_up_fraction(F.sum(tenths(r)), F.count(r) * 10, 2)


def percent_2dp(part: Column, whole: Column) -> Column:
    """part * 100 / whole, rounded half up to 2 places."""
    return half_up_fraction(part.cast("long") * 100, whole, 2)


def like_contains_pattern(text: str | Column) -> Column:
    """LIKE pattern ``%text%`` where only % and _ are wildcards.

    Spark's LIKE treats backslash as its escape character; doubling it makes
    every backslash of the text a literal one.
    """
    t = col_of(text)
    return F.concat(F.lit("%"), F.replace(t, F.lit("\\"), F.lit("\\\\")), F.lit("%"))


def split_tokens(c: str | Column, trim: str = "space") -> Column:
    """Split a comma list into an array of trimmed pieces (empties kept).

    ``trim='space'`` strips U+0020 only, as the warehouse does; ``trim='zs'``
    strips every space separator, as the dashboard does.  A NULL list gives
    NULL.
    """
    parts = F.split(col_of(c), ",", -1)
    if trim == "space":
        return F.transform(parts, lambda p: F.trim(p))
    if trim == "zs":
        return F.transform(parts, lambda p: strip_space_separators(p))
    if trim == "none":
        return parts
    raise ValueError(f"unknown trim mode {trim!r}")
