"""Approximate, bounded-memory summaries for sizing and skew detection.

* ``approx_distinct_terms``: HyperLogLog++ over subjects and objects, merged
  map-side, so no term is shuffled.
* ``approx_size_quantiles``: Greenwald-Khanna quantiles of per-root sizes.
* ``heavy_objects``: Misra-Gries heavy hitters. Each task keeps at most
  ``k`` counters over its Arrow batches; the per-task summaries are summed
  with a ``groupBy``. A term's estimate undercounts by at most M/(k+1) for
  M statement rows in total (Misra-Gries summaries add up), so with
  ``k >= 2000`` every object in at least 1 % of rows is reported, none under
  0.9 % is, and each estimate is within 0.05 % of M.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The functions of this module run inside Python workers; ship them by value
# so that executors need pandas and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HLL_RELATIVE_ERROR = 0.005
QUANTILE_ACCURACY = 10000
HEAVY_COUNTERS = 2000


def approx_distinct_terms(triples: DataFrame, rsd: float = HLL_RELATIVE_ERROR) -> DataFrame:
    """One row: ``approx_terms``, the estimated number of distinct subjects and objects."""
    terms = triples.select(F.explode(F.array("subject", "object")).alias("term"))
    return terms.agg(F.approx_count_distinct("term", rsd).cast("double").alias("approx_terms"))


def approx_size_quantiles(sizes: DataFrame, col: str, qs=(0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``q, <col>``: approximate quantiles of a per-entity size column."""
    pct = F.percentile_approx(col, list(qs), accuracy)
    return sizes.agg(pct.alias("v")).select(
        F.posexplode("v").alias("i", col)
    ).select(F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"), F.col(col).cast("long"))


def _misra_gries(k: int):
    def summarize(batches):
        import pandas as pd

        counts = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            col = pdf["term"]
            total += len(col)
            counts = counts.add(col.value_counts(), fill_value=0)
            if len(counts) > k:
                cut = counts.nlargest(k + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        out = pd.DataFrame({"term": counts.index.astype(object), "n": counts.values.astype("int64")})
        out = pd.concat([out, pd.DataFrame({"term": [None], "n": [total]})], ignore_index=True)
        yield out

    return summarize


def heavy_objects(triples: DataFrame, share: float = 0.01, k: int = HEAVY_COUNTERS) -> DataFrame:
    """``term, approx_n`` for objects in at least ``share`` of all statement rows.

    A term is reported when its estimate reaches ``share - 1/(2k')`` of the
    rows, where ``1/k'`` bounds the relative undercount; with the default
    ``k`` that is 0.95 % for a 1 % share.
    """
    summaries = triples.select(F.col("object").alias("term")).mapInPandas(_misra_gries(k), "term string, n long")
    # At most k + 1 rows per task: small enough to keep in memory once.
    summed = summaries.groupBy("term").agg(F.sum("n").alias("n")).cache()
    m = summed.where(F.col("term").isNull()).first()
    total = int(m["n"]) if m is not None and m["n"] is not None else 0
    slack = 1.0 / (k + 1)
    threshold = share - min(slack, share * 0.05)
    return summed.where(F.col("term").isNotNull() & (F.col("n") >= F.lit(total * threshold))).select(
        "term", F.col("n").cast("double").alias("approx_n")
    )
