"""Customer filters and summaries by segment. Labels may be fitted or maintained manually."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    lit,
    row_number,
    sort_array,
    struct,
    try_divide,
)

from tillwise.operators.joins import salted_join
from tillwise.operators.purchases import compute_product_frequency
from tillwise.operators.ranking import top_k_per_group

TOP_CITIES_PER_SEGMENT = 3


def filter_labelled(labels: DataFrame) -> DataFrame:
    """Return `customer_id` and `segment` for customers with a non-null segment."""
    return labels.filter("segment IS NOT NULL").select("customer_id", "segment")


def attach_segments(df: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Left-join `segment` on `customer_id`; it is null if unlabelled or if `labels` is None."""
    if labels is None:
        return df.withColumn("segment", lit(None).cast("int"))
    return df.join(filter_labelled(labels), "customer_id", "left")


def segment_members(labels: DataFrame, segment: int | None) -> DataFrame:
    """Return the label rows for one segment, or no rows if `segment` is None."""
    return labels.filter(col("segment") == lit(segment))


def compute_segment_sizes(labels: DataFrame) -> DataFrame:
    """Return the `customer_count` of each segment."""
    return (
        filter_labelled(labels)
        .groupBy("segment")
        .agg(count("*").alias("customer_count"))
    )


def find_largest_segment(labels: DataFrame) -> int | None:
    """Return the largest segment, breaking ties by lowest id, or None if there are no segments."""
    largest = (
        compute_segment_sizes(labels).orderBy(desc("customer_count"), "segment").first()
    )
    return largest.segment if largest else None


def filter_by_segment(
    df: DataFrame, labels: DataFrame, segment: int | None
) -> DataFrame:
    """Filter rows, such as purchase lines, to the customers in one segment."""
    return salted_join(
        df, filter_labelled(segment_members(labels, segment)), "customer_id"
    )


def summarize_segments(labels: DataFrame, totals: DataFrame) -> DataFrame:
    """Return customer and buyer counts, `segment_spend` and per-buyer `avg_spend` by segment."""
    return (
        filter_labelled(labels)
        .join(totals.select("customer_id", "total_spend"), "customer_id", "left")
        .groupBy("segment")
        .agg(
            count("*").alias("customer_count"),
            count("total_spend").alias("buyer_count"),
            F.sum("total_spend").alias("segment_spend"),
        )
        .withColumn(
            "avg_spend", try_divide(col("segment_spend").cast("double"), "buyer_count")
        )
    )


def get_top_cities(
    labelled_customers: DataFrame, k: int = TOP_CITIES_PER_SEGMENT
) -> DataFrame:
    """Return each segment's top `k` cities by customer count."""
    counts = (
        labelled_customers.filter("segment IS NOT NULL AND city IS NOT NULL")
        .groupBy("segment", "city")
        .agg(count("*").alias("customer_count"))
    )
    return top_k_per_group(counts, "segment", [desc("customer_count"), "city"], k)


def segment_profiles(labelled_customers: DataFrame, totals: DataFrame) -> DataFrame:
    """Return each segment's size, mean spend and `main_cities` (most common first)."""
    ranked = sort_array(collect_list(struct("rank", "city", "customer_count")))
    cities = (
        get_top_cities(labelled_customers)
        .groupBy("segment")
        .agg(ranked.alias("main_cities"))
    )
    summary = summarize_segments(labelled_customers, totals).drop("segment_spend")
    return summary.join(cities, "segment", "left")


def compute_segment_product_frequency(
    purchases: DataFrame, labels: DataFrame
) -> DataFrame:
    """Count purchase lines per segment and product as `frequency`, ranked within each segment.

    Each window partition has one row per sold product, regardless of how many customers and
    purchases the segment has.
    """
    window = Window.partitionBy("segment").orderBy(desc("frequency"), "product_id")
    return (
        compute_product_frequency(purchases)
        .join(filter_labelled(labels), "customer_id")
        .groupBy("segment", "product_id")
        .agg(F.sum("times_bought").alias("frequency"))
        .withColumn("rank", row_number().over(window))
    )
