"""Segmentation features: each buyer's mean quantity of each product, as a z-score.

Mean-centring would make the matrix dense. The vectors therefore stay sparse and unscaled, and the
scaling is applied to the other operand of each multiplication.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tillwise.operators.joins import salted_join
from tillwise.operators.sparse import (
    check_model_size,
    collect_entries,
    get_model_size_limit,
)
from tillwise.sources.scratch import materialize


def fit_scaler(cells: DataFrame, buyer_count: int | None = None) -> DataFrame:
    """Compute each product's `mean` and population standard `deviation` over all buyers.

    Missing cells count as 0. The deviation of a constant feature is exactly 0. Pass `buyer_count`
    if it is already known.
    """
    count_subquery = cells.agg(count_distinct("customer_id")).scalar()
    density = count("*") / (count_subquery if buyer_count is None else lit(buyer_count))
    low = F.min("mean_quantity")
    high = F.max("mean_quantity")
    observed_mean = avg("mean_quantity")
    observed_variance = when(low < high, var_pop("mean_quantity")).otherwise(0.0)
    # The law of total variance over observed and missing cells avoids catastrophic cancellation.
    variance = density * observed_variance + density * (1 - density) * observed_mean**2
    return cells.groupBy("product_id").agg(
        (density * observed_mean).alias("mean"), sqrt(variance).alias("deviation")
    )


def z_score(value: Column) -> Column:
    """Standardize `value` by the row's `mean` and `deviation`; return 0 for a constant feature."""
    return coalesce(try_divide(value - col("mean"), "deviation"), lit(0.0))


def standardize(cells: DataFrame, scaler: DataFrame) -> DataFrame:
    """Add each cell's `z_score` and `unbought_z`, the z-score of its product's missing cells."""
    return salted_join(cells, scaler, "product_id").select(
        *cells.columns,
        z_score(col("mean_quantity")).alias("z_score"),
        z_score(lit(0.0)).alias("unbought_z"),
    )


@dataclass(frozen=True)
class Scaler:
    """Fitted scaler statistics, stored as arrays in ascending order of product id."""

    products: pd.Index
    mean: np.ndarray
    deviation: np.ndarray

    @classmethod
    def from_table(cls, scaler: DataFrame) -> "Scaler":
        """Collect a scaler table to the driver, failing if it exceeds the model size limit."""
        table = scaler.limit(get_model_size_limit() + 1).toArrow().sort_by("product_id")
        check_model_size(len(table), "even a part of the scaler")
        products = pd.Index(table["product_id"].to_numpy())
        return cls(products, table["mean"].to_numpy(), table["deviation"].to_numpy())

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the scaler to a DataFrame in the format returned by `fit_scaler`."""
        columns = {
            "product_id": self.products,
            "mean": self.mean,
            "deviation": self.deviation,
        }
        return spark.createDataFrame(pa.table(columns))

    @property
    def factors(self) -> np.ndarray:
        """Per-product scale factors (`1 / deviation`), or 0 for constant features."""
        has_variance = self.deviation > 0
        return np.divide(
            1, self.deviation, out=np.zeros(len(has_variance)), where=has_variance
        )


@dataclass(frozen=True)
class Features:
    """Sparse buyer `vectors` (`customer_id`, `entries`), the buyer count and the fitted scaler."""

    vectors: DataFrame
    buyers: int
    scaler: Scaler


def build_buyer_vectors(cells: DataFrame, only: Column | None = None) -> DataFrame:
    """Build one sparse vector per buyer from the cells matching the optional `only` predicate."""
    return collect_entries(cells, "mean_quantity", only=only)


def explode_vectors(vectors: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode the output of `build_buyer_vectors` back into cells, retaining `extra_cols`."""
    entries = inline("entries").alias("product_id", "mean_quantity")
    return vectors.select("customer_id", *extra_cols, entries)


def build_customer_features(cells: DataFrame) -> Features:
    """Build features from the customer-product matrix. Spend is deliberately excluded."""
    vectors = materialize(build_buyer_vectors(cells))
    buyer_count = vectors.count()
    return Features(
        vectors,
        buyer_count,
        Scaler.from_table(fit_scaler(explode_vectors(vectors), buyer_count)),
    )
