"""File formats configured for lossless write/read round trips."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, json_object_keys
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Escape quotes by doubling them (RFC 4180) and preserve whitespace.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}
_JSON_OPTIONS = {"ignoreNullFields": "false", "mode": "FAILFAST"}
_DEFAULT_OPTIONS = {"csv": _CSV_OPTIONS, "json": _JSON_OPTIONS}
# Uncompressed text is many times larger than Parquet. The fastest gzip level saves most of that.
_TEXT_COMPRESSION = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
# Text formats truncate timestamps to milliseconds by default, reordering closely spaced changes.
_TIMESTAMP_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a stored table or has an incompatible type."""


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format with options that override the lossless defaults."""

    name: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def compressed(self) -> "FileFormat":
        """Return this format with gzip enabled for CSV and JSON, unless a codec is already set."""
        has_codec = {"compression", "codec"} & {
            option.lower() for option in self.options
        }
        if self.name not in _DEFAULT_OPTIONS or has_codec:
            return self
        return FileFormat(self.name, {**_TEXT_COMPRESSION, **self.options})

    def write(self, df: DataFrame, path: str) -> None:
        """Write `df` to `path`, which must not already exist."""
        df.write.options(
            **self._options(timestampNTZFormat=_TIMESTAMP_MICROS_FORMAT)
        ).save(path, self.name)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read the columns in `schema`, raising on a missing column instead of returning nulls."""
        read_fn = {"csv": self._read_csv, "json": self._read_json}.get(
            self.name, self._read_typed
        )
        return read_fn(spark, path, schema).to(schema)

    def _options(self, **defaults: str) -> dict[str, str]:
        return {**_DEFAULT_OPTIONS.get(self.name, {}), **defaults, **self.options}

    def _read_typed(
        self, spark: SparkSession, path: str, schema: StructType
    ) -> DataFrame:
        df = spark.read.load(path, self.name, **self._options())
        require_columns(path, schema, df.columns)
        for expected_field in schema:
            actual_type = df.schema[expected_field.name].dataType
            if not _is_compatible_type(actual_type, expected_field.dataType):
                raise SchemaMismatchError(
                    f"column {expected_field.name} of {path} is {actual_type.simpleString()}, "
                    f"not {expected_field.dataType.simpleString()}"
                )
        return df

    def _read_csv(
        self, spark: SparkSession, path: str, schema: StructType
    ) -> DataFrame:
        types = {column.name: column.dataType for column in schema}
        # Only strings can span lines, so tables without them stay splittable. Spark always reads
        # an unquoted empty field as null; a nullValue that never occurs keeps "" an empty string.
        multi_line = str(StringType() in types.values())
        options = self._options(multiLine=multi_line, nullValue=uuid4().hex)
        header = spark.read.options(**options).csv(path).columns
        require_columns(path, schema, header)
        read_schema = StructType(
            [StructField(name, types.get(name, StringType())) for name in header]
        )
        return spark.read.options(**options).csv(path, read_schema, enforceSchema=False)

    def _read_json(
        self, spark: SparkSession, path: str, schema: StructType
    ) -> DataFrame:
        def find_present_columns(json_df: DataFrame) -> list[str]:
            json_keys = json_df.select(explode(json_object_keys("value")).alias("key"))
            matching_keys = json_keys.filter(col("key").isin(schema.names)).distinct()
            return [row.key for row in matching_keys.collect()]

        # Some writers omit null fields, so the first record alone cannot prove a column is missing.
        raw_df = spark.read.text(path)
        if (
            len(find_present_columns(raw_df.limit(1))) < len(schema)
            and not raw_df.isEmpty()
        ):
            require_columns(path, schema, find_present_columns(raw_df))
        return spark.read.options(**self._options()).json(path, schema)


PARQUET = FileFormat()


def require_columns(
    table_name: str, schema: StructType, actual_columns: list[str]
) -> None:
    """Raise `SchemaMismatchError`, naming the table, if any column in `schema` is missing."""
    missing = [name for name in schema.names if name not in actual_columns]
    if missing:
        raise SchemaMismatchError(
            f"{table_name} lacks the column(s) {', '.join(missing)}"
        )


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    return (
        actual in (expected, NullType())
        or (isinstance(actual, IntegralType) and isinstance(expected, IntegralType))
        or (isinstance(actual, NumericType) and isinstance(expected, DecimalType))
        or (actual, expected) == (TimestampType(), TimestampNTZType())
    )
