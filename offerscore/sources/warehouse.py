"""Read raw customer data from a table or a warehouse query."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from offerscore.sources.dated_store import DEFAULT_FILES

_JDBC_FETCH_OPTIONS = {"fetchsize": "10000"}


@dataclass(frozen=True)
class WarehouseQuery:
    """A query that runs in the JDBC database at ``url``, or against the session catalog if ``url`` is unset.

    ``options``, such as ``user`` and ``password``, are passed to Spark's JDBC source. JDBC reads are parallelized
    by splitting a numeric or date ``partition_column`` into ``connections`` ranges, or by opening one connection per
    entry in ``predicates``, which together must match every row exactly once. Partition on evenly distributed values
    such as record IDs; a customer key can be too skewed. A single-connection, single-task read must be requested
    explicitly with ``serial``.
    """

    sql: str
    url: str | None = field(default=None, repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    partition_column: str | None = None
    connections: int = DEFAULT_FILES
    predicates: Sequence[str] = ()
    serial: bool = False

    def __post_init__(self) -> None:
        if (
            self.url
            and sum(map(bool, (self.partition_column, self.predicates, self.serial)))
            != 1
        ):
            raise ValueError(
                "A database needs exactly one of a partition column, predicates or a serial read"
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the query result with the warehouse's schema. Downstream filters are pushed down."""
        if self.url is None:
            return spark.sql(self.sql)
        if self.predicates:
            properties = {**_JDBC_FETCH_OPTIONS, **self.options}
            return spark.read.jdbc(
                self.url,
                _as_subquery(self.sql),
                predicates=list(self.predicates),
                properties=properties,
            )
        reader = self._reader(spark, self.sql)
        if column := self.partition_column:
            bounds_sql = f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM ({self.sql}) bounded"
            lower, upper = self._reader(spark, bounds_sql).load().first()
            if lower is not None:
                range_options = {
                    "lowerBound": str(lower),
                    "upperBound": str(upper),
                    "numPartitions": self.connections,
                }
                return reader.options(partitionColumn=column, **range_options).load()
        return reader.load()

    def _reader(self, spark: SparkSession, sql: str) -> DataFrameReader:
        options = {
            **_JDBC_FETCH_OPTIONS,
            **self.options,
            "url": self.url,
            "dbtable": _as_subquery(sql),
        }
        return spark.read.format("jdbc").options(**options)


Source = DataFrame | WarehouseQuery | str


def read_source(spark: SparkSession, source: Source) -> DataFrame:
    """Read a source. A string is a Parquet path if it contains a slash, otherwise a catalog table name."""
    if isinstance(source, DataFrame):
        return source
    if isinstance(source, WarehouseQuery):
        return source.read(spark)
    return spark.read.parquet(source) if "/" in source else spark.read.table(source)


def _as_subquery(sql: str) -> str:
    return f"({sql}) extracted"
