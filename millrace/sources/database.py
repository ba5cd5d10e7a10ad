"""Parallel extraction from a relational database over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import is_local

SETTINGS_PREFIX = "spark.millrace.jdbc."
_READ_OPTIONS = {"preferTimestampNTZ": "true", "fetchsize": "10000"}


@dataclass(frozen=True)
class Database:
    """A JDBC URL with its connection properties and maximum number of concurrent connections."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """Build a ``Database`` from the ``spark.millrace.jdbc.*`` session settings.

        Settings other than ``url`` and ``connections`` become connection properties. A local
        session with no ``url`` falls back to an embedded in-memory Derby database.
        """
        properties = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        connections = int(properties.pop("connections", cls.connections))
        return cls(
            properties.pop("url", None) or _embedded_jdbc_url(spark),
            properties,
            connections,
        )

    def read(
        self, spark: SparkSession, relation: str, **partition_options: object
    ) -> DataFrame:
        """Read a table or subquery, using one connection unless ``partition_options`` are given."""
        properties = {**_READ_OPTIONS, **self.properties}
        return spark.read.jdbc(
            self.url, relation, properties=properties, **partition_options
        )


def _embedded_jdbc_url(spark: SparkSession) -> str:
    if not is_local(spark):
        raise ValueError(
            f"set {SETTINGS_PREFIX}url: executors cannot share an in-process database"
        )
    # Derby would otherwise leave a log file in the working directory.
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return "jdbc:derby:memory:millrace;create=true"


def read_database_table(
    spark: SparkSession, database: Database, table: str, partition_col: str
) -> DataFrame:
    """Read a full table over parallel connections, partitioned on an integer column.

    Spark's built-in JDBC partitioning uses equal-width ranges, which causes skew when IDs are
    unevenly distributed. It is therefore only used to read the IDs, whose quantiles define the
    ranges for the full read. The outer ranges are unbounded, and the first also includes nulls.
    """
    dialect = getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
        database.url
    )
    quoted_col = dialect.quoteIdentifier(partition_col)
    read = partial(database.read, spark)
    min_id, max_id = read(
        f"(SELECT MIN({quoted_col}) AS lo, MAX({quoted_col}) AS hi FROM {table}) ids"
    ).first()
    num_partitions = database.connections
    if min_id == max_id or num_partitions == 1:
        return read(table)
    ids_df = read(
        table,
        column=partition_col,
        lowerBound=min_id,
        upperBound=max_id,
        numPartitions=num_partitions,
    )
    quantiles = [i / num_partitions for i in range(1, num_partitions)]
    boundaries = sorted(
        set(ids_df.select(F.percentile_approx(partition_col, quantiles)).first()[0])
    )
    predicates = [
        f"{quoted_col} <= {boundaries[0]} OR {quoted_col} IS NULL",
        *(
            f"{quoted_col} > {start} AND {quoted_col} <= {end}"
            for start, end in pairwise(boundaries)
        ),
        f"{quoted_col} > {boundaries[-1]}",
    ]
    return read(table, predicates=predicates)
