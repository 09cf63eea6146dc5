"""Schema definitions for the shop's source tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
PRICE = DecimalType(12, 2)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_CUSTOMER_FIELDS = dict(
    customer_id=ID, customer_name=TEXT, email=TEXT, city=TEXT, signup_date=DateType()
)
_PURCHASE_FIELDS = dict(
    purchase_id=ID,
    customer_id=ID,
    product_id=ID,
    purchase_date=DateType(),
    quantity=IntegerType(),
    unit_price=PRICE,
)

SOURCE_SCHEMAS = {
    "customers": columns(**_CUSTOMER_FIELDS),
    "products": columns(id=ID, product_name=TEXT, category=TEXT, price=PRICE),
    "purchases": columns(**_PURCHASE_FIELDS),
    "segment_labels": columns(customer_id=ID, segment=IntegerType()),
    "purchase_feed": columns(
        change_id=ID,
        changed_at=TimestampNTZType(),
        cancelled=BooleanType(),
        **_PURCHASE_FIELDS
    ),
    "customer_updates": columns(
        update_id=ID, changed_at=TimestampNTZType(), **_CUSTOMER_FIELDS
    ),
    "dashboard_requests": columns(
        request_id=ID,
        requested_at=TimestampNTZType(),
        customer_name=TEXT,
        wants_export=BooleanType(),
    ),
    "purchase_dump": columns(line_id=ID, file_name=TEXT, raw_line=TEXT),
}

OPERATIONAL_TABLES = ("customers", "products", "purchases")
CUSTOMER_COLUMNS = tuple(_CUSTOMER_FIELDS)
LINE_COLUMNS = tuple(_PURCHASE_FIELDS)
PRODUCT_DETAILS = ("product_name", "category", "price")
