"""Validate raw lines and split them into typed rows and a quarantine.

All operators are narrow projections and filters over the line table: no
shuffle, and the scan reads only the ``id`` and ``value`` columns.

The split and the double cast are the costly part of a line, so they are
evaluated once: :func:`with_parsed` produces the typed parts through a
one-element ``inline``, and the validity filter runs on its output.  A filter
on generator output stays above the generator, so Catalyst does not copy the
cast into the filter (which a plain filter-then-project would do); this cuts
the parse cost by about a third.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearcast.functions import lines as L


def with_parsed(lines: DataFrame, keep: list, value_col: str = "value",
                width: int = L.DEFAULT_WIDTH) -> DataFrame:
    """``keep`` columns plus ``year``, ``features`` and ``valid``, the parse evaluated once per line."""
    v = F.col(value_col)
    parsed = lines.select(*keep, F.inline(F.array(L.parsed_fields(v, width))))
    valid = L.is_valid_parsed(F.col("shape_ok"), F.col("year"), F.col("features"), width)
    return parsed.select(*keep, "year", "features", valid.alias("valid"))


def tag_lines(lines: DataFrame, id_col: str = "line_id", value_col: str = "value",
              width: int = L.DEFAULT_WIDTH, keep: list[str] | None = None) -> DataFrame:
    """Every line with ``valid``, ``reason``, ``n_fields``, and (for valid lines) ``year`` and ``features``.

    Columns named in ``keep`` are carried along.
    """
    keep = keep or []
    p = with_parsed(lines, [*keep, F.col(id_col), F.col(value_col).alias("value")], value_col, width)
    v = F.col("value")
    return p.select(
        *keep,
        F.col(id_col),
        v,
        F.col("valid"),
        L.field_count(v).alias("n_fields"),
        F.when(~F.col("valid"), L.invalid_reason(v, width)).alias("reason"),
        F.when(F.col("valid"), F.col("year")).alias("year"),
        F.when(F.col("valid"), F.col("features")).alias("features"),
    )


def parse_labeled(lines: DataFrame, id_col: str = "line_id", value_col: str = "value",
                  width: int = L.DEFAULT_WIDTH) -> DataFrame:
    """Typed rows ``(id, year int, features array<double>)`` for the valid lines only.

    Repeated lines keep a row each; invalid lines give no row.
    """
    p = with_parsed(lines, [F.col(id_col)], value_col, width)
    return p.where(F.col("valid")).select(F.col(id_col), "year", "features")


def invalid_lines(lines: DataFrame, id_col: str = "line_id", value_col: str = "value",
                  width: int = L.DEFAULT_WIDTH) -> DataFrame:
    """Quarantine report: ``(id, value, n_fields, reason)`` for every invalid line."""
    v = F.col(value_col)
    return lines.where(~L.is_valid_line(v, width)).select(
        F.col(id_col),
        v.alias("value"),
        L.field_count(v).alias("n_fields"),
        L.invalid_reason(v, width).alias("reason"),
    )


def repaired_lines(lines: DataFrame, id_col: str = "line_id", value_col: str = "value",
                   width: int = L.DEFAULT_WIDTH) -> DataFrame:
    """Typed rows of the invalid lines that are valid once rewritten in the usual format (:func:`~yearcast.functions.lines.common_format`)."""
    v = F.col(value_col)
    rewritten = lines.where(~L.is_valid_line(v, width)).select(F.col(id_col), L.common_format(v).alias(value_col))
    return parse_labeled(rewritten, id_col, value_col, width)


def width_census(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines counted by their number of comma-separated fields, valid or not."""
    return (
        lines.select(L.field_count(F.col(value_col)).alias("n_fields"))
        .groupBy("n_fields")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def feature_width(lines: DataFrame, id_col: str = "line_id", value_col: str = "value") -> DataFrame:
    """Feature width of an export, read from its first all-numeric line (any field count).

    One row ``(line_id, n_features)``: the smallest id among lines whose fields
    are a label followed by finite numbers, and that line's field count minus one.
    Lines are checked in ranges of ids, each a hundred times as long as the one before, until one
    holds such a line; a file in id order is then read no further than that.
    """
    v, k = F.col(value_col), F.col(id_col)
    line = F.struct(k.alias("line_id"), (L.field_count(v) - 1).alias("n_features"))
    low, high = lines.agg(F.min(k), F.max(k)).first()
    found, length = None, 1000
    while found is None and low is not None and low <= high:
        end = min(low + length - 1, high)
        found = lines.where(k.between(low, end)).where(L.all_fields_numeric(v)).agg(F.min_by(line, k)).first()[0]
        low, length = end + 1, length * 100
    return lines.sparkSession.createDataFrame([found] if found else [], f"line_id {lines.schema[id_col].dataType.simpleString()}, n_features int")
