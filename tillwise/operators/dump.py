"""Parse comma-separated lines from a point-of-sale dump into typed purchase lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, size, split, trim, when

from tillwise.operators.joins import salted_join
from tillwise.sources.schemas import LINE_COLUMNS, SOURCE_SCHEMAS
from tillwise.sources.scratch import materialize

# Validation regex for each field, in field order.
FIELD_PATTERNS = {
    "purchase_id": r"[0-9]{1,18}",
    "customer_id": r"[0-9]{1,18}",
    "product_id": r"[0-9]{1,18}",
    "purchase_date": r"(19|[2-9][0-9])[0-9]{2}-[0-9]{2}-[0-9]{2}",
    "quantity": r"-?[0-9]{1,9}",
    "unit_price": r"-?[0-9]{1,10}(\.[0-9]{1,2})?",
}

STATUS_OK = "ok"
STATUS_DUPLICATE = "repeat"
QUARANTINE_STATUSES = ("bad_shape", "bad_value", STATUS_DUPLICATE)


def parse_lines(dump: DataFrame) -> DataFrame:
    """Add a `status` and the six typed columns, which are null unless the line is 'ok'.

    The other statuses are 'blank', 'header', 'bad_shape' (not six fields) and 'bad_value'. Fields
    are trimmed of spaces, and all but the first may be empty. Malformed lines never fail the job.
    """
    raw_fields = {
        f"_{name}": trim(get("_fields", i)) for i, name in enumerate(FIELD_PATTERNS)
    }
    parsed_fields = {}
    is_valid = col("purchase_id").isNotNull()
    for name, pattern in FIELD_PATTERNS.items():
        text = col(f"_{name}")
        data_type = SOURCE_SCHEMAS["purchases"][name].dataType
        parsed_fields[name] = when(
            text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type)
        )
        is_valid &= (text == "") | col(name).isNotNull()
    status = (
        when(col("raw_line").isNull() | (trim("raw_line") == ""), "blank")
        .when(col("_purchase_id") == "purchase_id", "header")
        .when(size("_fields") != len(FIELD_PATTERNS), "bad_shape")
        .when(~is_valid, "bad_value")
        .otherwise(STATUS_OK)
    )
    typed_cols = [
        when(col("status") == STATUS_OK, col(name)).alias(name) for name in LINE_COLUMNS
    ]
    return (
        dump.withColumn("_fields", split("raw_line", ",", len(FIELD_PATTERNS) + 1))
        .withColumns(raw_fields)
        .withColumns(parsed_fields)
        .withColumn("status", status)
        .select(*dump.columns, "status", *typed_cols)
    )


def classify_lines(dump: DataFrame) -> DataFrame:
    """Run `parse_lines` and mark all but the first valid line per `purchase_id` as 'repeat'."""
    parsed = materialize(parse_lines(dump))
    duplicate_ids = (
        parsed.filter(col("status") == STATUS_OK)
        .groupBy("purchase_id")
        .agg(F.min("line_id").alias("first_line"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    status = when(col("line_id") > col("first_line"), STATUS_DUPLICATE).otherwise(
        col("status")
    )
    joined = salted_join(parsed, duplicate_ids, "purchase_id", "left")
    return joined.withColumn("status", status).select(parsed.columns)
