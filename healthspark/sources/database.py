"""Read and write tables in a SQL database over JDBC.

Executors never write to a live table. They write to a new staging table in parallel, which is then
merged in a single transaction, so a load that fails at any point leaves the target unchanged.

JDBC's calendar skips 5 to 14 October 1582, so a mistyped date in that range is stored as the 15th.
"""

import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from healthspark.errors import InvalidArgumentError
from healthspark.schemas import DOUBLE, INT, STRING, TABLES, TIMESTAMP_NTZ
from healthspark.session import is_local, materialize, create_scratch_folder

JDBC_URL_KEY = "spark.healthspark.jdbc.url"
MAX_STAGING_ATTEMPTS = 3
# Many databases ignore case or trailing spaces in keys. Hashing string keys ensures exact matches.
KEY_DIGEST_COLUMN = "key_digest"
LOADED_BATCHES_TABLE = "loaded_batches"

_SQL_TYPES = {DOUBLE: "DOUBLE PRECISION", INT: "INTEGER", TIMESTAMP_NTZ: "TIMESTAMP"}


class Database:
    """JDBC access to the library's tables, using at most ``connections`` parallel connections.

    ``properties`` are passed to Spark's JDBC source, for example ``user`` and ``password``.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self._spark = spark
        self._url = url
        self._properties = {
            "batchsize": "5000",
            "fetchsize": "5000",
            **(properties or {}),
        }
        self._connections = connections
        self._one_write_at_a_time = threading.RLock()

    def exists(self, name: str) -> bool:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            schema = connection.getSchema()
            stored_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name
            )
            return metadata.getTables(None, schema, stored_name, None).next()

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, range-partitioned by ``subject_id``."""
        bounds_query = (
            f'MIN("subject_id") AS low_id, MAX("subject_id") AS high_id FROM {name}'
        )
        min_id, max_id = self._select(bounds_query).first()
        df = self._spark.read.option("preferTimestampNTZ", True).jdbc(
            self._url,
            name,
            column="subject_id",
            lowerBound=min_id or 0,
            upperBound=max_id or 0,
            numPartitions=self._connections,
            properties=self._properties,
        )
        return df.to(TABLES[name].schema)

    def read_unmerged(self, name: str) -> DataFrame:
        """Equivalent to ``read``, since a database does not retain superseded rows."""
        return self.read(name)

    def highest_id(self, name: str) -> int | None:
        return self._select(f'MAX("id") AS highest_id FROM {name}').first()[0]

    def has_batch(self, name: str, label: str) -> bool:
        """Return whether a batch with this label has already been merged into the table."""
        query = f"batch FROM {LOADED_BATCHES_TABLE} WHERE batch = {_format_batch_literal(name, label)}"
        return self.exists(LOADED_BATCHES_TABLE) and not self._select(query).isEmpty()

    def create(self, name: str, schema: StructType, key: Sequence[str]) -> None:
        """Create an empty table with a unique index on the key, if it does not already exist."""
        if self.exists(name):
            return
        empty_df, key = _with_key_digest(
            self._spark.createDataFrame([], schema).limit(0), key
        )
        with self._staged(empty_df, key) as staging:
            self._execute(
                f"CREATE TABLE {name} AS SELECT * FROM {staging} WITH NO DATA",
                f"CREATE UNIQUE INDEX {name}_key ON {name} ({_format_column_list(key)})",
            )

    def drop(self, name: str) -> None:
        if self.exists(name):
            self._execute(f"DROP TABLE {name}")

    def add_columns(self, name: str, schema: StructType) -> list[str]:
        """Add missing numeric and timestamp columns from ``schema`` and return their names."""
        existing = self._columns(name)
        missing = [
            f for f in schema if f.name not in existing and f.dataType in _SQL_TYPES
        ]
        self._execute(
            *(
                f'ALTER TABLE {name} ADD COLUMN "{f.name}" {_SQL_TYPES[f.dataType]}'
                for f in missing
            )
        )
        return [field.name for field in missing]

    def upsert(self, name: str, df: DataFrame, label: str | None = None) -> None:
        """Upsert rows, one per key. Skip the batch if ``label`` was already merged."""
        self._merge(name, df, label, replaces=True)

    def append(self, name: str, df: DataFrame, label: str | None = None) -> None:
        """Insert only rows with new keys. Skip the batch if ``label`` was already merged."""
        self._merge(name, df, label, replaces=False)

    def publish(self, name: str, df: DataFrame) -> None:
        """Sync the table to match ``df``, creating it if needed. Only changes are written."""
        key = list(TABLES[name].key)
        self.create(name, df.schema, key)
        existing_df = materialize(self.read(name).select(df.columns))
        changed_df, merge_key = self._keyed(name, materialize(df.subtract(existing_df)))
        deleted_df, _ = self._keyed(
            name, existing_df.join(df, key, "left_anti").select(key)
        )
        with self._staged(changed_df, merge_key) as upserts, self._staged(
            deleted_df, merge_key
        ) as deletes:
            self._execute(
                _build_delete_matched_sql(name, deletes, merge_key),
                _build_delete_matched_sql(name, upserts, merge_key),
                _build_insert_missing_sql(name, upserts, merge_key, changed_df.columns),
            )

    def _merge(
        self, name: str, df: DataFrame, label: str | None, replaces: bool
    ) -> None:
        if label and self.has_batch(name, label):
            return
        df, key = self._keyed(name, df)
        with self._staged(df, key) as staging:
            statements = (
                [_build_delete_matched_sql(name, staging, key)] if replaces else []
            )
            statements.append(_build_insert_missing_sql(name, staging, key, df.columns))
            if label:
                if not self.exists(LOADED_BATCHES_TABLE):
                    self._execute(
                        f"CREATE TABLE {LOADED_BATCHES_TABLE} (batch VARCHAR(255) PRIMARY KEY)"
                    )
                batch_literal = _format_batch_literal(name, label)
                statements.append(
                    f"INSERT INTO {LOADED_BATCHES_TABLE} VALUES ({batch_literal})"
                )
            self._execute(*statements)

    def _keyed(self, name: str, df: DataFrame) -> tuple[DataFrame, Sequence[str]]:
        """Return ``df`` and its merge key, adding the key digest if the table uses one."""
        key = TABLES[name].key
        return (
            _with_key_digest(df, key)
            if KEY_DIGEST_COLUMN in self._columns(name)
            else (df, key)
        )

    @contextmanager
    def _staged(self, df: DataFrame, key: Sequence[str]) -> Iterator[str]:
        """Write ``df`` to a new staging table, yield its name, and drop it on exit.

        Partitions commit independently, so losing an executor just after a commit causes duplicate
        inserts on retry. A row count check detects this and the table is rewritten.
        """
        staging = f"staging_{uuid.uuid4().hex[:16]}"
        expected_count = df.count()
        writer = df.repartition(self._connections, *key).write
        if KEY_DIGEST_COLUMN in key:
            writer = writer.option(
                "createTableColumnTypes", f"{KEY_DIGEST_COLUMN} VARCHAR(64)"
            )
        with self._one_write_at_a_time:
            try:
                for _ in range(MAX_STAGING_ATTEMPTS):
                    writer.jdbc(self._url, staging, "overwrite", self._properties)
                    if (
                        self._select(f"COUNT(*) AS row_count FROM {staging}").first()[0]
                        == expected_count
                    ):
                        break
                else:
                    raise OSError(
                        f"{staging} does not hold the {expected_count} rows sent to it"
                    )
                self._execute(
                    f"CREATE INDEX {staging}_key ON {staging} ({_format_column_list(key)})"
                )
                yield staging
            finally:
                self.drop(staging)

    def _columns(self, name: str) -> list[str]:
        return self._select(f"* FROM {name}").columns

    def _select(self, select_body: str) -> DataFrame:
        query = f"(SELECT {select_body}) answer"
        return self._spark.read.jdbc(self._url, query, properties=self._properties)

    def _execute(self, *statements: str) -> None:
        """Run the statements in a single transaction."""
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()

    @contextmanager
    def _connection(self) -> Iterator:
        """Yield a JDBC connection from the driver JVM. Uncommitted work is rolled back on exit."""
        java = self._spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self._properties)
        connection = java.sql.DriverManager.getConnection(self._url, properties)
        connection.setAutoCommit(False)
        try:
            yield connection
        finally:
            connection.rollback()
            connection.close()


def get_configured_database(spark: SparkSession) -> Database:
    """Return the database at the JDBC URL configured in ``spark.healthspark.jdbc.url``."""
    if url := spark.conf.get(JDBC_URL_KEY, None):
        return Database(spark, url)
    raise InvalidArgumentError(
        f"set {JDBC_URL_KEY} to a database that all executors can reach"
    )


def get_configured_or_embedded_database(spark: SparkSession) -> Database:
    """Return the configured database, falling back to a new embedded one in local mode.

    The fallback is a Derby database in a scratch folder, accessible only to the driver process.
    """
    if spark.conf.get(JDBC_URL_KEY, None) or not is_local(spark):
        return get_configured_database(spark)
    folder = create_scratch_folder(spark, "database").removeprefix("file:")
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.file", f"{folder}/derby.log"
    )
    return Database(spark, f"jdbc:derby:{folder}/health;create=true")


def _with_key_digest(
    df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, Sequence[str]]:
    """Hash any string key columns into ``KEY_DIGEST_COLUMN``, which replaces them in the key."""
    string_columns = [name for name in key if df.schema[name].dataType == STRING]
    if not string_columns:
        return df, key
    hashed_df = df.withColumn(
        KEY_DIGEST_COLUMN, F.sha2(F.concat_ws("\0", *string_columns), 256)
    )
    return hashed_df, [
        *(name for name in key if name not in string_columns),
        KEY_DIGEST_COLUMN,
    ]


def _build_delete_matched_sql(table: str, staging: str, key: Sequence[str]) -> str:
    return f"DELETE FROM {table} WHERE {_build_exists_clause(table, staging, key)}"


def _build_insert_missing_sql(
    table: str, staging: str, key: Sequence[str], columns: Sequence[str]
) -> str:
    column_list = _format_column_list(columns)
    exists_clause = _build_exists_clause(staging, table, key)
    return f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {staging} WHERE NOT {exists_clause}"


def _build_exists_clause(outer_table: str, inner_table: str, key: Sequence[str]) -> str:
    join_condition = " AND ".join(
        f'{inner_table}."{name}" = {outer_table}."{name}"' for name in key
    )
    return f"EXISTS (SELECT 1 FROM {inner_table} WHERE {join_condition})"


def _format_column_list(columns: Sequence[str]) -> str:
    return ", ".join(f'"{name}"' for name in columns)


def _format_batch_literal(name: str, label: str) -> str:
    return "'" + f"{name}/{label}".replace("'", "''") + "'"
