"""RFM (recency, frequency, monetary value) scoring of buyers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_diff, lit, when

from tillwise.functions.dates import date_literal
from tillwise.functions.money import TOTAL_TYPE, line_total, sum_amounts
from tillwise.operators.ranking import rank_all
from tillwise.sources.scratch import materialize

SCORE_LEVELS = 5
# The metric behind each score; higher is better. Buyers with no purchase date rank as least recent.
_SCORE_METRICS = {
    "frequency_score": "purchase_count",
    "recency_score": f"coalesce(-recency_days, {-(2**40)})",
    "spend_score": "total_spend",
}


def compute_rfm_scores(
    purchases: DataFrame, num_levels: int = SCORE_LEVELS
) -> DataFrame:
    """Compute and score each buyer's `recency_days`, `purchase_count` and `total_spend`.

    Recency is relative to the latest date in `purchases`. Scores range from 1 to `num_levels`,
    based on the fraction of buyers with a strictly worse value, so ties get the same score.
    """
    totals = materialize(
        purchases.groupBy("customer_id").agg(
            F.max("purchase_date").alias("last_day"),
            count("*").alias("purchase_count"),
            sum_amounts(line_total()).alias("total_spend"),
        )
    )
    latest_date, buyer_count = totals.agg(
        F.max("last_day"), count("customer_id")
    ).first()
    recency = date_diff(date_literal(latest_date), "last_day").alias("recency_days")
    buyers = totals.filter("customer_id IS NOT NULL").select(
        "customer_id", recency, "purchase_count", "total_spend"
    )
    metrics = {
        name: F.expr(expr).cast(TOTAL_TYPE) for name, expr in _SCORE_METRICS.items()
    }
    scores = dict.fromkeys(metrics, lit(1))
    for name, level, threshold in _compute_score_thresholds(
        buyers, metrics, buyer_count, num_levels
    ):
        scores[name] = when(metrics[name] >= threshold, level).otherwise(scores[name])
    return buyers.withColumns(scores)


def _compute_score_thresholds(
    buyers: DataFrame, metrics: dict[str, Column], buyer_count: int, num_levels: int
) -> list[tuple]:
    """Return the minimum metric value for each level of each score, in ascending order.

    Distinct values are ranked across partitions, and only the thresholds are collected.
    """
    metric_values = buyers.select(
        [metric.alias(name) for name, metric in metrics.items()]
    )
    counts = (
        metric_values.unpivot([], None, "name", "merit")
        .groupBy("name", "merit")
        .count()
    )
    ranked = rank_all(counts, ["name", "merit"], running={"so_far": "count"})
    # Each preceding metric adds exactly `buyer_count` to the running sum; the modulo removes it.
    lower_count_sql = f"(so_far - count) % {max(buyer_count, 1)}"
    level = F.expr(f"1 + {num_levels} * ({lower_count_sql}) div {max(buyer_count, 1)}")
    return sorted(ranked.groupBy("name", level).agg(F.min("merit")).collect())
