"""Read and write relational database tables over JDBC.

The caller supplies the URL and the connection properties; the database's JDBC driver must be on
Spark's classpath.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from queuelens.sources.schemas import TABLE_SCHEMAS
from queuelens.sources.tables import Tables

# Integer column used to range-partition each table for parallel reads.
PARTITION_COLUMNS = {
    "wait_times": "measurement_id",
    "parks": "park_id",
    "rides": "park_id",
    "holidays": "holiday_id",
    "park_schedules": "park_id",
    "report_queue": "park_id",
}

# Spark column name -> database column name, where the two differ.
DATABASE_COLUMN_NAMES = {
    "ts": "timestamp",
    "holiday_date": "date",
    "schedule_date": "date",
    "report_id": "id",
}

FETCH_SIZE = 10_000
INSERT_BATCH_SIZE = 1_000


def _conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Rename and cast database columns to match the table's declared schema."""
    columns = [
        F.col(DATABASE_COLUMN_NAMES.get(field.name, field.name))
        .cast(field.dataType)
        .alias(field.name)
        for field in StructType.fromDDL(TABLE_SCHEMAS[table_name])
    ]
    return df.select(*columns)


class DatabaseTables(Tables):
    """Batch source that reads the six database tables over JDBC and the rest from a directory."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        url: str,
        properties: Mapping[str, str],
        connections: int = 16,
    ):
        super().__init__(spark, folder)
        self.url = url
        self.properties = properties
        self.connections = connections

    def read(self, name: str) -> DataFrame:
        """Read a table over parallel connections, partitioned by id range."""
        if name not in PARTITION_COLUMNS:
            return super().read(name)
        partition_column = PARTITION_COLUMNS[name]
        options = {"fetchsize": str(FETCH_SIZE), **self.properties}
        bounds_query = f"(SELECT min({partition_column}) AS low, max({partition_column}) AS high FROM {name}) bounds"
        lower_bound, upper_bound = self.spark.read.jdbc(
            self.url, bounds_query, properties=options
        ).first()
        df = self.spark.read.jdbc(
            self.url,
            name,
            partition_column,
            lower_bound or 0,
            upper_bound or 0,
            self.connections,
            properties=options,
        )
        return _conform_to_schema(df, name)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows in batched inserts. A task retried after its commit inserts duplicates."""
        options = {
            "batchsize": str(INSERT_BATCH_SIZE),
            "numPartitions": str(self.connections),
        }
        writer = df.withColumnsRenamed(DATABASE_COLUMN_NAMES).write
        writer.jdbc(self.url, name, "append", {**options, **self.properties})
