"""Month-over-month buyer transitions between behavioural segments."""

from collections import defaultdict
from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwise.functions.dates import date_literal, month_start
from tillwise.operators.features import build_customer_features
from tillwise.operators.kmeans import SEGMENT_COUNT, KMeansConfig
from tillwise.operators.matrix import interactions
from tillwise.operators.segment_model import SegmentModel
from tillwise.sources.scratch import materialize

DRIFT_SCHEMA = (
    "month_start date, previous_month date, from_segment int, to_segment int, "
    "movement string, buyer_count bigint"
)

TransitionCounts = Mapping[tuple[int | None, int | None], int]


def fit_monthly_segments(
    purchases: DataFrame, k: int = SEGMENT_COUNT, config: KMeansConfig = KMeansConfig()
) -> dict[date, DataFrame]:
    """Refit the scaler and centroids for each month with buyers and return labels in month order.

    Monthly data has few lines per buyer, so random initialization converges to a different poor
    local optimum each time, which would look like drift. Each month is therefore warm-started from
    the previous month's centroids, if it had all `k`. There is no look-ahead, so later purchases
    do not change earlier labels.
    """
    dated = purchases.filter("purchase_date IS NOT NULL")
    monthly = interactions(
        dated.withColumn("month", month_start("purchase_date")), "month"
    )
    cells = materialize(monthly, partition_by="month")
    labels, model = {}, None
    for month in sorted(
        row.month for row in cells.select("month").distinct().collect()
    ):
        features = build_customer_features(
            cells.filter(col("month") == date_literal(month))
        )
        if model and len(model.segments) == k:
            model = model.refit(features, config)
        else:
            model = SegmentModel.fit(features, k, config)
        labels[month] = materialize(model.assign(features.vectors))
    return labels


def match_segments(transitions: TransitionCounts, k: int) -> dict[int, int]:
    """Greedily map new segment ids to old ones, in descending order of shared buyers.

    `transitions` counts buyers by (old id, new id). Unmatched segments get the unused ids.
    """
    id_map: dict[int, int] = {}
    overlapping = [pair for pair in transitions if None not in pair]
    for old, new in sorted(overlapping, key=lambda pair: (-transitions[pair], pair)):
        if new not in id_map and old not in id_map.values():
            id_map[new] = old
    unmatched = [new for new in range(k) if new not in id_map]
    return id_map | dict(zip(unmatched, sorted(set(range(k)) - set(id_map.values()))))


def compute_segment_drift(
    purchases: DataFrame, k: int = SEGMENT_COUNT, config: KMeansConfig = KMeansConfig()
) -> DataFrame:
    """Count buyers by segment transition between each month and the next month with buyers.

    `movement` is 'stayed', 'moved', 'arrived' (no `from_segment`) or 'lapsed' (no `to_segment`).
    Segment ids are stable across months. Only counts per segment pair are collected to the driver.
    """
    spark = purchases.sparkSession
    labels = fit_monthly_segments(purchases, k, config)
    prev_months = dict(zip(list(labels)[1:], labels))
    monthly_counts = [
        labels[prev_month]
        .selectExpr("customer_id", "segment AS old")
        .join(
            labels[month].selectExpr("customer_id", "segment AS new"),
            "customer_id",
            "full",
        )
        .groupBy(date_literal(month).alias("month"), "old", "new")
        .count()
        for month, prev_month in prev_months.items()
    ]
    rows_by_month = defaultdict(list)
    for month, *transition in (
        reduce(DataFrame.union, monthly_counts).collect() if monthly_counts else []
    ):
        rows_by_month[month].append(transition)

    report, id_map = [], {segment: segment for segment in range(k)}
    for month, prev_month in prev_months.items():
        transitions = {
            (id_map.get(old), new): count for old, new, count in rows_by_month[month]
        }
        id_map = match_segments(transitions, k)
        for (old, new), count in transitions.items():
            new = id_map.get(new)
            report.append(
                (month, prev_month, old, new, _classify_transition(old, new), count)
            )
    return spark.createDataFrame(report, DRIFT_SCHEMA)


def _classify_transition(old: int | None, new: int | None) -> str:
    if old is None or new is None:
        return "arrived" if old is None else "lapsed"
    return "stayed" if old == new else "moved"
