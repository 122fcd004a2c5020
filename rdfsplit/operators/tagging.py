"""Tag statements with the root marker and list the roots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rdfsplit import DEFAULT_MARKER
from rdfsplit.functions import terms


def tag_triples(triples: DataFrame, marker: str = DEFAULT_MARKER) -> DataFrame:
    """Add ``tag``: ``Patient`` when the predicate's last segment is the marker.

    The segment is the text after the predicate's last ``/`` or ``\\``; the
    comparison is exact and case-sensitive.
    """
    return triples.withColumn("tag", terms.tag(F.col("predicate"), marker))


def find_roots(triples: DataFrame, marker: str = DEFAULT_MARKER) -> DataFrame:
    """Distinct subjects of marker statements, as column ``root``.

    The filter runs before the shuffle and ``distinct`` aggregates map-side,
    so a root with millions of marker statements costs one row per task.
    """
    return (
        triples.where(terms.tag(F.col("predicate"), marker) == F.lit("Patient"))
        .select(F.col("subject").alias("root"))
        .distinct()
    )
