"""Talk durations from the details extract (seconds written as digits)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_PROBS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def usable_seconds(details: DataFrame) -> F.Column:
    """The duration as an integer when it is ASCII digits only, else NULL."""
    d = F.col("duration")
    return F.when(d.rlike(r"^[0-9]+\z"), d.try_cast("bigint"))


def duration_stats(details: DataFrame) -> DataFrame:
    s = usable_seconds(details)
    return details.agg(F.count(F.lit(1)).alias("rows"), F.count(s).alias("usable"),
                       F.min(s).alias("min_seconds"), F.max(s).alias("max_seconds"),
                       F.avg(s).alias("mean_seconds"))


def duration_quantiles(details: DataFrame, probs=QUANTILE_PROBS,
                       accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles (Greenwald-Khanna summaries merged across tasks);
    the rank error is at most ``1 / accuracy`` of the number of values."""
    s = usable_seconds(details)
    q = details.agg(F.percentile_approx(s, list(probs), accuracy).alias("_q"))
    ps = F.array(*[F.lit(float(p)) for p in probs])
    return (q.where(F.col("_q").isNotNull())
            .select(F.inline(F.arrays_zip(ps.alias("p"), F.col("_q").alias("duration_seconds")))))
