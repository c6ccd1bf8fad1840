"""Parallel reads and writes of relational database tables over JDBC."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from cursus.model import Table

JDBC_SCHEME = "jdbc:"
DERBY_URL_PREFIX = "jdbc:derby:"
JDBC_BATCH_SIZE = 10_000
NO_PARTITION = -1

# Databases that measure VARCHAR length in UTF-16 code units, where one code point may take two units.
UTF16_DATABASES = (DERBY_URL_PREFIX, "jdbc:h2:", "jdbc:hsqldb:")


@dataclass(frozen=True)
class Database:
    """A JDBC database whose tables are named `clients`, `sessions` and so on.

    `connections` caps parallelism to limit the load on the database. `properties` are passed to the JDBC connection.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema, partitioned into one id range per connection."""
        reader = self.spark.read.format("jdbc").options(
            **self._options(), fetchsize=JDBC_BATCH_SIZE
        )
        dialect = self._dialect()
        [id_column] = (
            dialect.quoteIdentifier(name)
            for name in reader.load(dbtable=table.label).columns
            if name.lower() == "id"
        )
        bounds_query = f"(SELECT MIN({id_column}) AS lowest, MAX({id_column}) AS highest FROM {table.label}) ids"
        min_id, max_id = reader.load(dbtable=bounds_query).first()
        if min_id is not None:
            reader = reader.options(
                partitionColumn="id", lowerBound=min_id, upperBound=max_id
            )
        return table.conform(reader.load(dbtable=table.label))

    def read_all(self, *tables: Table) -> list[DataFrame]:
        """Read several tables and return them in the given order."""
        return [self.read(table) for table in tables]

    def write(self, table: Table, rows: DataFrame) -> None:
        """Write to an empty table. A missing table is created with its constraints, so its parent tables must exist.

        JDBC commits per task, so the row count is verified afterwards to detect duplicates from task retries.
        """
        rows = table.conform(rows)
        self._create_if_missing(table)
        if not self.read(table).isEmpty():
            raise ValueError(f"The target table {table.label} is not empty")
        self._append(table, rows)
        if self.read(table).count() != rows.count():
            raise RuntimeError(
                f"The copy of {table.label} has a wrong number of rows; empty it and copy again"
            )

    def _create_if_missing(self, table: Table) -> None:
        """Create the table if it does not exist.

        Spark's writer declares no key constraints, so the DDL runs directly through Spark's JDBC connection factory.
        """
        jvm, dialect = self.spark._jvm, self._dialect()
        jdbc = jvm.org.apache.spark.sql.execution.datasources.jdbc
        types = jvm.org.apache.spark.sql.types.DataTypes
        options = jdbc.JdbcOptionsInWrite(
            self.url, table.label, jvm.PythonUtils.toScalaMap(dict(self.properties))
        )
        text_type, timestamp_type = (
            jdbc.JdbcUtils.getJdbcType(spark_type, dialect).databaseTypeDefinition()
            for spark_type in (types.StringType, types.TimestampNTZType)
        )
        ddl = create_table_sql(
            table,
            text_type,
            timestamp_type,
            2 if self.url.startswith(UTF16_DATABASES) else 1,
        )
        with closing(
            dialect.createConnectionFactory(options).apply(NO_PARTITION)
        ) as connection:
            if not jdbc.JdbcUtils.tableExists(connection, options):
                connection.createStatement().executeUpdate(ddl)

    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _append(self, table: Table, rows: DataFrame) -> None:
        """Append rows. Derby rejects Spark's nulls in VARCHAR columns, so Derby inserts omit those columns when null."""
        subsets = [rows]
        if self.url.startswith(DERBY_URL_PREFIX):
            for name in (
                column.name
                for column in table.fields
                if column.nullable and column.max_length
            ):
                null_subsets = [
                    df.filter(df[name].isNull()).drop(name) for df in subsets
                ]
                subsets = [df.dropna(subset=name) for df in subsets] + null_subsets
        for df in subsets:
            writer = df.write.format("jdbc").options(
                **self._options(), batchsize=JDBC_BATCH_SIZE
            )
            writer.save(mode="append", dbtable=table.label)

    def _options(self) -> dict:
        return {
            "url": self.url,
            "numPartitions": self.connections,
            "preferTimestampNTZ": True,
            **self.properties,
        }


def create_table_sql(
    table: Table,
    text_type: str = "TEXT",
    timestamp_type: str = "TIMESTAMP",
    length_factor: int = 1,
) -> str:
    """Build the CREATE TABLE statement with its constraints. `text_type` is the SQL type for unbounded strings.

    Length limits are in code points. Each is multiplied by `length_factor`, the maximum number of database length
    units per code point, so that every valid string fits.
    """
    clauses = []
    for column in table.fields:
        sql_type = {"string": text_type, "timestamp_ntz": timestamp_type}.get(
            column.type, column.type.upper()
        )
        clause = f"{column.name} {f'VARCHAR({column.max_length * length_factor})' if column.max_length else sql_type}"
        clause += "" if column.nullable else " NOT NULL"
        clause += f" REFERENCES {column.parent.label} (id)" if column.parent else ""
        clauses.append(clause)
    clauses.append(f"PRIMARY KEY ({', '.join(table.key)})")
    clauses.extend(f"UNIQUE ({', '.join(key)})" for key in table.unique)
    return f"CREATE TABLE {table.label} ({', '.join(clauses)})"
