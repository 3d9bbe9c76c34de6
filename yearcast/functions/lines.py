"""Column expressions that validate and type one raw ``label,f1,...,fd`` line.

Everything here is a built-in Spark expression, so validation runs inside the
JVM (whole-stage code generation) with no Python round trip.

A line is valid when:

* splitting at every comma gives exactly ``width + 1`` fields;
* after trimming spaces and tabs, field 0 is an optional sign and decimal
  digits that fit a 32-bit integer;
* every other field is an optional sign, digits with an optional point and
  fraction (or a point and digits), and an optional exponent, and the value it
  denotes is a finite double.

Anything else (empty lines, headers, quotes, empty fields, words, ``nan``,
``inf``, ``2001.0`` as a label, other widths) is invalid.  The first failing
rule gives the reason: ``width``, then ``year``, then ``feature``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_WIDTH = 90

# Grammar of the label field after trimming: an optional sign and decimal digits.
LABEL_FIELD = "[+-]?[0-9]+"

REASON_WIDTH = "width"
REASON_YEAR = "year"
REASON_FEATURE = "feature"


def label_pattern() -> str:
    """Java regex for a trimmed label field."""
    return f"^{LABEL_FIELD}\\z"


def fields(value: Column) -> Column:
    """All comma-separated fields, trailing empty fields kept."""
    return F.split(value, ",", -1)


def field_count(value: Column) -> Column:
    """Number of commas plus one; an empty line has one field."""
    return F.size(fields(value)).cast("int")


def trim_pad(c: Column) -> Column:
    """Trim spaces and tabs only (not other whitespace)."""
    return F.trim(c, F.lit(" \t"))


def label_value(value: Column) -> Column:
    """Field 0 as an int, or NULL when it is not a valid 32-bit label."""
    first = trim_pad(F.element_at(fields(value), 1))
    return F.when(first.rlike(label_pattern()), first.try_cast("int"))


def feature_values(value: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Fields 1..width cast to ``array<double>`` (nearest double to the text).

    A field that is not a number becomes NULL; the cast trims the padding itself.
    """
    return F.slice(fields(value), 2, width).try_cast("array<double>")


# Characters a valid line can hold.  Excluding every other character (letters such as
# d, f, x, inf, nan, quotes, semicolons) leaves the double cast accepting exactly the
# number grammar of the module docstring, so the cast itself validates each numeric field.
FOREIGN_CHARACTER = "[^0-9eE+\\-., \\t]"

_INF = float("inf")


def _all_finite_numbers(arr: Column, count) -> Column:
    """``arr`` has ``count`` elements, none NULL (a field the cast rejected) and none infinite.

    The array is consumed once: infinities and NULLs are removed and the size compared.
    """
    kept = F.array_remove(F.array_remove(F.array_compact(arr), F.lit(_INF)), F.lit(-_INF))
    return F.size(kept) == count


def leading_label(value: Column) -> Column:
    """Field 0 as an int when it is an optional sign and digits (padding allowed); else NULL.

    An anchored ``regexp_extract`` reads only the first field, without splitting the line.
    """
    first = F.regexp_extract(value, "^[ \\t]*([+-]?[0-9]+)[ \\t]*(?:,|\\z)", 1)
    return F.when(first != "", first.try_cast("int"))


def is_valid_line(value: Column, width: int = DEFAULT_WIDTH) -> Column:
    """True exactly for lines that parse into a label and ``width`` finite doubles."""
    return (
        (field_count(value) == width + 1)
        & ~value.rlike(FOREIGN_CHARACTER)
        & leading_label(value).isNotNull()
        & _all_finite_numbers(feature_values(value, width), width)
    )


def parsed_fields(value: Column, width: int = DEFAULT_WIDTH) -> Column:
    """``struct(year, features, shape_ok)`` of a line, each part computed once.

    ``shape_ok`` is the width and character test; the line is valid when
    ``shape_ok`` holds, ``year`` is not NULL and ``features`` are all finite
    (see :func:`is_valid_parsed`).
    """
    return F.struct(
        leading_label(value).alias("year"),
        feature_values(value, width).alias("features"),
        ((field_count(value) == width + 1) & ~value.rlike(FOREIGN_CHARACTER)).alias("shape_ok"),
    )


def is_valid_parsed(shape_ok: Column, year: Column, features: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Validity from the parts of :func:`parsed_fields`; equals :func:`is_valid_line`."""
    return shape_ok & year.isNotNull() & _all_finite_numbers(features, width)


def invalid_reason(value: Column, width: int = DEFAULT_WIDTH) -> Column:
    """First rule a line breaks: ``width``, ``year`` or ``feature``; NULL if valid."""
    return (
        F.when(field_count(value) != width + 1, F.lit(REASON_WIDTH))
        .when(label_value(value).isNull(), F.lit(REASON_YEAR))
        .when(~is_valid_line(value, width), F.lit(REASON_FEATURE))
    )


def all_fields_numeric(value: Column) -> Column:
    """True when field 0 is a label and every other field a finite number, any count.

    Used to discover the feature width of an export from its first numeric line.
    """
    parts = fields(value)
    n_rest = F.greatest(F.size(parts) - 1, F.lit(0))
    nums = F.slice(parts, 2, n_rest).try_cast("array<double>")
    return (
        ~value.rlike(FOREIGN_CHARACTER)
        & leading_label(value).isNotNull()
        & _all_finite_numbers(nums, n_rest)
    )


def common_format(value: Column) -> Column:
    """A line of another export format in the usual one; no value is guessed.

    Semicolons become commas in a line without any comma, a field loses one pair of double quotes around it, and a
    label written as ``2001.0`` loses its zero fraction.
    """
    commas = F.when(value.contains(","), value).otherwise(F.translate(value, ";", ","))
    bare = F.transform(fields(commas), lambda f: trim_pad(F.regexp_replace(trim_pad(f), r'(?s)\A"(.*)"\z', "$1")))
    return F.regexp_replace(F.array_join(bare, ","), r"\A([^,]*)\.0+(?=,|\z)", "$1")
