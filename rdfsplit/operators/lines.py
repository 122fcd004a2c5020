"""Operators on delivered lines: classify, drop blanks, parse, quarantine.

Every delivered line is exactly one of three kinds:

* ``skip``       empty, white space only, or a ``#`` comment;
* ``statement``  subject, predicate, object, an optional fourth term, a dot
                 and an optional trailing comment;
* ``malformed``  anything else.

Parsing is one regex pass per line in the JVM. The regex runs in a
projection and rows are then selected with ``inline`` over a zero- or
one-element array, not with a filter: the optimizer pushes filters below
projections by copying the expression, which would run the regex twice.
Nothing here shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rdfsplit.functions import terms

SKIP, STATEMENT, MALFORMED = "skip", "statement", "malformed"
ON_MALFORMED = ("drop", "error")
TERMS = ("subject", "predicate", "object")


def _check_mode(on_malformed: str) -> None:
    if on_malformed not in ON_MALFORMED:
        raise ValueError(f"on_malformed must be one of {ON_MALFORMED}")


def _select_rows(df: DataFrame, cond: Column, row: Column, otherwise: Column | None = None) -> DataFrame:
    """Rows of ``row`` (a struct) where ``cond`` holds, via a generator."""
    arr = F.when(cond, F.array(row))
    if otherwise is not None:
        arr = arr.when(otherwise.isNotNull(), otherwise)
    return df.select(F.inline(arr.otherwise(F.array())))


def _kind(value: Column, packed: Column) -> Column:
    return (
        F.when(terms.packed_ok(packed), F.lit(STATEMENT))
        .when(terms.is_skippable(value), F.lit(SKIP))
        .otherwise(F.lit(MALFORMED))
    )


def classify_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """All input columns plus ``kind`` and the parsed ``subject, predicate, object``.

    Terms are null unless ``kind`` is ``statement``. Meant for aggregations
    over all lines; to select lines of one kind use the functions below.
    """
    packed = lines.withColumn("_packed", terms.pack_statement(F.col(value_col)))
    ok = terms.packed_ok(F.col("_packed"))
    return packed.select(
        *lines.columns,
        _kind(F.col(value_col), F.col("_packed")).alias("kind"),
        *(F.when(ok, t).alias(n) for t, n in zip(terms.unpack_statement(F.col("_packed")), TERMS)),
    )


def drop_blank_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Remove empty, white-space-only and comment lines; keep the rest as is."""
    return lines.where(~terms.is_skippable(F.col(value_col)))


def parse_triples(
    lines: DataFrame,
    on_malformed: str = "error",
    value_col: str = "value",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Statements of a line table as ``subject, predicate, object`` columns.

    Skippable lines are dropped. Malformed lines are dropped with
    ``on_malformed='drop'``; with ``'error'`` the job fails on the first one.
    Columns named in ``keep`` (such as the line's file and number) are
    carried along in front of the terms.
    """
    _check_mode(on_malformed)
    packed = lines.select(*keep, F.col(value_col).alias("_value"), terms.pack_statement(F.col(value_col)).alias("_packed"))
    row = F.struct(*(F.col(k) for k in keep), *terms.unpack_statement(F.col("_packed")))
    failure = None
    if on_malformed == "error":
        failure = F.when(
            ~terms.is_skippable(F.col("_value")),
            F.raise_error(F.concat(F.lit("malformed N-Triples line: "), F.substring(F.col("_value"), 1, 200))),
        )
    return _select_rows(packed, terms.packed_ok(F.col("_packed")), row, failure)


def malformed_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """The lines that are neither statements nor skippable, all columns kept."""
    packed = lines.withColumn("_packed", terms.pack_statement(F.col(value_col)))
    cond = ~terms.packed_ok(F.col("_packed")) & ~terms.is_skippable(F.col(value_col))
    return _select_rows(packed, cond, F.struct(*(F.col(c) for c in lines.columns)))


def split_statements_and_malformed(lines: DataFrame, keep: tuple[str, ...], value_col: str = "value") -> DataFrame:
    """One pass tagging each non-skippable line: statements parsed, malformed kept raw.

    Returns ``keep`` columns, ``kind`` (statement or malformed), ``value``
    and the three terms (null for malformed lines).
    """
    packed = lines.select(*keep, F.col(value_col).alias("value"), terms.pack_statement(F.col(value_col)).alias("_packed"))
    ok = terms.packed_ok(F.col("_packed"))
    tri = terms.unpack_statement(F.col("_packed"))
    row = F.struct(
        *(F.col(k) for k in keep),
        F.when(ok, F.lit(STATEMENT)).otherwise(F.lit(MALFORMED)).alias("kind"),
        F.col("value"),
        *(F.when(ok, t).alias(n) for t, n in zip(tri, TERMS)),
    )
    return _select_rows(packed, ok | ~terms.is_skippable(F.col("value")), row)


def quarantine_malformed_lines(lines: DataFrame) -> DataFrame:
    """Malformed delivered lines with their position and delivery time."""
    return malformed_lines(lines).select("file_name", "line_no", "value", "received_at")


def malformed_line_report(lines: DataFrame) -> DataFrame:
    """Per extract file: rows, skipped, statement and malformed counts."""
    c = classify_lines(lines.select("file_name", "value"))
    return c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("kind") == SKIP).alias("n_skipped"),
        F.count_if(F.col("kind") == STATEMENT).alias("n_statements"),
        F.count_if(F.col("kind") == MALFORMED).alias("n_malformed"),
    )
