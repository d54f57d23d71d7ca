"""Normalizers for the roster fields.

All are built-in Spark expressions. ANSI mode is on by default in Spark 4, so every
conversion uses a ``try_`` form and yields NULL instead of failing the job, except
``parse_dob_strict`` which is meant to fail on impossible dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Birth-date layouts, in the order they are tried. The first shape found anywhere in the
# text selects the layout; the whole text must then parse as a real date in that layout.
# Shapes use \d for an ASCII digit; None means "the text contains a space".
DOB_LAYOUTS: list[tuple[str | None, str]] = [
    (r"\d{2}/\d{2}/\d{4}", "MM/dd/yyyy"),
    (r"\d{4}/\d{2}/\d{2}", "yyyy/dd/MM"),
    (None, "dd MMM yyyy"),
    (r"\d{4}-\d{2}-\d{2}", "yyyy-MM-dd"),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def member_id_int(c: Column | str) -> Column:
    """Member id as a 32-bit integer: white space and a sign allowed, digits only, else NULL."""
    return _col(c).try_cast("int")


def normalize_gender(c: Column | str) -> Column:
    """'F'/'f' -> FEMALE, 'M'/'m' -> MALE, anything else upper-cased untrimmed; NULL stays NULL."""
    g = _col(c)
    return (
        F.when(g.isin("F", "f"), F.lit("FEMALE"))
        .when(g.isin("M", "m"), F.lit("MALE"))
        .otherwise(F.upper(g))
    )


def normalize_phone(c: Column | str) -> Column:
    """Remove parentheses, hyphens and white space; '+', '.', digits and letters stay."""
    return F.regexp_replace(_col(c), r"[()\-\s]", "")


def normalize_zip(c: Column | str) -> Column:
    """Trim spaces, keep five characters, read as an integer or NULL (leading zeros are lost)."""
    return F.substring(F.trim(_col(c)), 1, 5).try_cast("int")


def dob_shape_matches(c: Column | str, shape: str | None) -> Column:
    d = _col(c)
    if shape is None:
        return d.contains(" ")
    return d.rlike(shape)


def dob_layout(c: Column | str) -> Column:
    """Name of the layout the first matching shape test selects, 'none' or 'missing'."""
    d = _col(c)
    expr = F.when(d.isNull(), F.lit("missing"))
    for shape, layout in DOB_LAYOUTS:
        expr = expr.when(dob_shape_matches(d, shape), F.lit(layout))
    return expr.otherwise(F.lit("none"))


def parse_dob(c: Column | str) -> Column:
    """Lenient birth date: the selected layout must fit the whole text as a real date, else NULL."""
    d = _col(c)
    expr = None
    for shape, layout in DOB_LAYOUTS:
        cond = dob_shape_matches(d, shape)
        parsed = F.try_to_date(d, layout)
        expr = F.when(cond, parsed) if expr is None else expr.when(cond, parsed)
    return expr.otherwise(F.lit(None).cast("date"))


def parse_dob_strict(c: Column | str) -> Column:
    """Strict birth date: unknown shapes give NULL, an impossible date of a known shape fails the query."""
    d = _col(c)
    expr = None
    for shape, layout in DOB_LAYOUTS:
        cond = dob_shape_matches(d, shape)
        parsed = F.coalesce(
            F.try_to_date(d, layout),
            F.raise_error(F.concat(F.lit(f"Invalid birth date for layout {layout}: "), d)).cast("date"),
        )
        expr = F.when(cond, parsed) if expr is None else expr.when(cond, parsed)
    return expr.otherwise(F.lit(None).cast("date"))


def dob_unparsable_known_shape(c: Column | str) -> Column:
    """True when the text has a known layout's shape but is not a real date in that layout."""
    d = _col(c)
    return dob_layout(d).isin([layout for _, layout in DOB_LAYOUTS]) & parse_dob(d).isNull()


def exact_date(c: Column | str) -> Column:
    """A date written exactly as yyyy-MM-dd, without spaces; anything else and impossible dates give NULL."""
    d = _col(c)
    return F.when(d.rlike(r"\A\d{4}-\d{2}-\d{2}\z"), F.try_to_date(d, "yyyy-MM-dd"))
