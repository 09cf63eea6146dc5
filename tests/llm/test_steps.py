"""Test salted joins on skewed keys and the bitmap prefilter that reduces shuffle volume."""

from collections import Counter

from pyspark.sql.functions import count, spark_partition_id

from tests.compare import assert_same_rows
from tillwise.llm.steps import salted_join, prefiltered_left_join, bitmap_prefilter


def test_salted_join_matches_plain_join_without_partition_skew(
    spark, as_on_a_cluster, configure
):
    configure("spark.sql.shuffle.partitions", "16")
    facts_df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, 7, id % 500) AS key")
    lookup_df = (
        facts_df.groupBy("key").agg(count("*").alias("size")).filter("key < 400")
    )
    joined_df = salted_join(facts_df, lookup_df, ["key"], "id", "left")
    result = joined_df.withColumn("task", spark_partition_id()).toArrow()
    assert_same_rows(
        result.drop_columns("task"), facts_df.join(lookup_df, "key", "left")
    )
    assert max(Counter(result["task"].to_pylist()).values()) < 3 * 9000 / 16


def test_bitmap_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("int(nullif(id, 1)) AS key", "'mine' AS bits")
    lookup_df = spark.range(0, 20_000, 100).selectExpr("id AS key", "-id AS detail")
    assert 200 <= bitmap_prefilter(df, lookup_df, "key").count() < 210
    assert_same_rows(
        prefiltered_left_join(df, lookup_df, "key"), df.join(lookup_df, "key", "left")
    )
