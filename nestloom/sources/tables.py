"""Read source tables with declared schemas from Parquet files or a database."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from itertools import batched, pairwise
from uuid import UUID

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StructType

from nestloom.frames import union_all
from nestloom.schema import SchemaMismatchError, is_uuid
from nestloom.workspace import new_temp_table_path

IDS_PER_QUERY = 1000
CONNECTIONS = 16


class TypedSource(ABC):
    """Source tables with declared schemas. Every access rereads the table, so long-running jobs see new rows."""

    def __init__(self, spark: SparkSession, schemas: Mapping[str, StructType]):
        self.spark = spark
        self.schemas = schemas

    @abstractmethod
    def __getitem__(self, table: str) -> DataFrame:
        """Read the declared columns of a table."""

    @abstractmethod
    def actual_schema(self, table: str) -> StructType:
        """Return the table's schema as stored in the source."""

    def readable_as(self, actual: DataType, declared: DataType) -> bool:
        return actual.simpleString() == declared.simpleString()

    def check(self, table: str) -> None:
        """Raise if a declared column is missing or has an incompatible type. Extra columns are allowed."""
        actual_types = {
            column.name: column.dataType for column in self.actual_schema(table)
        }
        mismatches = [
            column.simpleString()
            for column in self.schemas[table]
            if column.name not in actual_types
            or not self.readable_as(actual_types[column.name], column.dataType)
        ]
        if mismatches:
            raise SchemaMismatchError(
                f"source table {table} lacks {', '.join(mismatches)}"
            )


class FileSource(TypedSource):
    """A source that reads each table from the file or directory ``<folder>/<table>.parquet``."""

    def __init__(
        self, spark: SparkSession, folder: str, schemas: Mapping[str, StructType]
    ):
        super().__init__(spark, schemas)
        self.folder = folder

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(self.schemas[table]).parquet(self._path(table))

    def actual_schema(self, table: str) -> StructType:
        return self.spark.read.parquet(self._path(table)).schema

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"


class JdbcSource(TypedSource):
    """A source that reads one database schema over JDBC, with predicate pushdown and column pruning.

    A table whose first column is a UUID is range-partitioned on that column and read over
    ``partitions`` connections. ``options`` (user, password, etc.) are passed to Spark's JDBC reader.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        schemas: Mapping[str, StructType],
        namespace: str = "content",
        partitions: int = CONNECTIONS,
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, schemas)
        self.url = url
        self.namespace = namespace
        self.partitions = partitions
        self.options = {"fetchsize": "10000", **(options or {})}

    def __getitem__(self, table: str) -> DataFrame:
        return self._declared(table, self.partitions)

    def look_up(self, table: str, key: str, ids_df: DataFrame) -> DataFrame:
        """Fetch the rows for any number of ids using index-friendly ``IN`` lists, and stage them as Parquet.

        Spark's JDBC reader needs its predicates built on the driver. The ids are therefore streamed through the
        driver in batches of one list per connection, so it never holds more than one partition of ids.
        """
        literal = F.col("id").cast("string")
        if not isinstance(ids_df.schema["id"].dataType, NumericType):
            literal = F.concat(
                F.lit("'"), F.regexp_replace(literal, r"['\\]", r"\\$0"), F.lit("'")
            )
        literals = (
            text
            for (text,) in ids_df.select(literal).dropna().distinct().toLocalIterator()
        )
        table_df = self._declared(table, partitions=1)
        staging_path = new_temp_table_path(self.spark)
        staging_path.make_folder()
        for id_lists in batched(batched(literals, IDS_PER_QUERY), self.partitions):
            matched_df = union_all(
                table_df.filter(f"`{key}` IN ({', '.join(id_list)})")
                for id_list in id_lists
            )
            matched_df.write.parquet(str(staging_path), mode="append")
        return self.spark.read.schema(table_df.schema).parquet(str(staging_path))

    def actual_schema(self, table: str) -> StructType:
        return self._read(table, partitions=1).schema

    def readable_as(self, actual: DataType, declared: DataType) -> bool:
        both_numeric = isinstance(actual, NumericType) and isinstance(
            declared, NumericType
        )
        return both_numeric or super().readable_as(actual, declared)

    def _declared(self, table: str, partitions: int) -> DataFrame:
        columns = (
            F.col(column.name).cast(column.dataType) for column in self.schemas[table]
        )
        return self._read(table, partitions).select(*columns)

    def _read(self, table: str, partitions: int) -> DataFrame:
        first_field = self.schemas[table][0]
        predicates = (
            build_uuid_range_predicates(first_field.name, partitions)
            if is_uuid(first_field)
            else None
        )
        return self.spark.read.jdbc(
            self.url,
            f"{self.namespace}.{table}",
            predicates=predicates,
            properties=self.options,
        )


def build_uuid_range_predicates(column: str, num_partitions: int) -> list[str]:
    """Build SQL predicates that split a UUID column into equal ranges. Every row matches exactly one."""
    bounds = [UUID(int=(i << 128) // num_partitions) for i in range(1, num_partitions)]
    if not bounds:
        return ["1 = 1"]
    inner_ranges = [
        f"{column} >= '{low}' AND {column} < '{high}'" for low, high in pairwise(bounds)
    ]
    return [
        f"({column} < '{bounds[0]}' OR {column} IS NULL)",
        *inner_ranges,
        f"{column} >= '{bounds[-1]}'",
    ]


def open_source(
    spark: SparkSession, location: str, schemas: Mapping[str, StructType], **jdbc_kwargs
) -> TypedSource:
    """Return a :class:`JdbcSource` if ``location`` is a JDBC URL, otherwise a :class:`FileSource`."""
    if location.startswith("jdbc:"):
        return JdbcSource(spark, location, schemas, **jdbc_kwargs)
    return FileSource(spark, location, schemas)
