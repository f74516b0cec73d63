"""Export the star schema to a relational database over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession

from peermart.model import (
    DIMENSIONS,
    FACTS,
    MART_TABLES,
    PEERS,
    REPORT_METRIC,
    StarSchema,
    Table,
)
from peermart.operators.loading import Load, prepare_staged_load
from peermart.operators.star import filter_known_members, join_dimensions
from peermart.scratch import (
    discarding_intermediates,
    materialize,
    materialize_with_count,
    scratch_folder,
)
from peermart.session import is_local, require_settings
from peermart.sources.dialects import Derby, Dialect
from peermart.sources.folders import qualify_path

_CONFIG_PREFIX = "spark.peermart.database"
_DERBY_SHUTDOWN_SQLSTATE = "08006"

# Disable the log file in the working directory, skip disk syncs, and size buffers to avoid spills.
_DERBY_SETTINGS = {
    "derby.stream.error.method": "java.io.Writer.nullWriter",
    "derby.system.durability": "test",
    "derby.storage.pageCacheSize": "20000",
    "derby.storage.sortBufferMax": "500000",
}


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. The driver JAR must be on Spark's classpath.

    ``connections`` limits the number of tasks that access the database concurrently.
    """

    url: str
    user: str
    password: str = field(repr=False)
    connections: int = 8

    def __post_init__(self) -> None:
        require_settings(url=self.url, user=self.user, password=self.password)
        if self.connections < 1:
            raise ValueError("connections must be at least 1")

    @classmethod
    def of_session(cls, spark: SparkSession) -> Database | None:
        """The database that ``spark.peermart.database.<field>`` describe, if any of them is set."""
        settings = [
            spark.conf.get(f"{_CONFIG_PREFIX}.{key}", None)
            for key in ("url", "user", "password")
        ]
        if all(value is None for value in settings):
            return None
        return cls(
            *settings,
            int(spark.conf.get(f"{_CONFIG_PREFIX}.connections", str(cls.connections))),
        )

    @property
    def dialect(self) -> Dialect:
        return Derby() if self.url.startswith("jdbc:derby:") else Dialect()

    def table_names(self, spark: SparkSession) -> set[str]:
        """Return the lowercase names of the tables and views in the user's schema."""
        with closing(_connect(spark, self.url, self.user, self.password)) as connection:
            result_set = connection.getMetaData().getTables(
                None, connection.getSchema(), "%", None
            )
            return {
                result_set.getString("TABLE_NAME").lower()
                for _ in iter(result_set.next, False)
            }

    def execute(self, spark: SparkSession, statements: Iterable[str]) -> None:
        """Execute statements in a single transaction."""
        connection = _connect(spark, self.url, self.user, self.password)
        try:
            connection.setAutoCommit(False)
            jdbc_statement = connection.createStatement()
            for sql in statements:
                jdbc_statement.executeUpdate(sql)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def append(self, df: DataFrame, table_name: str) -> None:
        writer = df.write.format("jdbc").options(**self._options(), dbtable=table_name)
        writer.options(numPartitions=self.connections, batchsize=10_000).mode(
            "append"
        ).save()

    def query(self, spark: SparkSession, query: str) -> DataFrame:
        """Push a query down to the database. Uses one connection, so the result should be small."""
        return spark.read.format("jdbc").load(**self._options(), query=query)

    def id_range(self, spark: SparkSession, table: Table) -> Row:
        """Return the minimum and maximum ID of a mart table, or nulls if it is empty."""
        id_column = f'"{table.id_column}"'
        bounds_sql = f'SELECT MIN({id_column}) AS "low", MAX({id_column}) AS "high" FROM {table.name}'
        return self.query(spark, bounds_sql).first()

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read a mart table in parallel, partitioned by primary key range."""
        min_id, max_id = self.id_range(spark, table)
        df = spark.read.format("jdbc").load(
            **self._options(),
            dbtable=table.name,
            partitionColumn=table.id_column,
            lowerBound=min_id or 0,
            upperBound=max_id or 0,
            numPartitions=self.connections,
            fetchsize=10_000,
        )
        return df.select(*table.columns)

    def star(self, spark: SparkSession) -> StarSchema:
        return StarSchema(*(self.read(spark, table) for table in MART_TABLES))

    def _options(self) -> dict[str, str]:
        return {"url": self.url, "user": self.user, "password": self.password}


def _connect(spark: SparkSession, *settings: str):
    return spark._jvm.java.sql.DriverManager.getConnection(*settings)


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a new scratch Derby database for trial runs. Only this process can access it."""
    if not is_local(spark):
        raise ValueError(
            "Executors cannot reach an embedded database. Give connection settings."
        )
    for name, value in _DERBY_SETTINGS.items():
        spark._jvm.System.setProperty(name, value)
    scheme, _, path = qualify_path(spark, scratch_folder(spark, "database")).partition(
        ":"
    )
    url = f"jdbc:derby:{'directory' if scheme == 'file' else 'memory'}:{path}"
    user, password = "mart", uuid.uuid4().hex
    _connect(spark, f"{url};create=true", user, password).close()
    try:
        yield Database(url, user, password)
    finally:
        try:
            _connect(spark, f"{url};shutdown=true", user, password)
        except Py4JJavaError as error:
            # Derby reports a successful shutdown as an error.
            if error.java_exception.getSQLState() != _DERBY_SHUTDOWN_SQLSTATE:
                raise


def declare(
    spark: SparkSession,
    database: Database,
    metric: str = REPORT_METRIC,
    peers: Sequence[str] = PEERS,
) -> None:
    """Create any missing mart tables, apply comments, and replace the report view."""
    dialect = database.dialect
    existing_names = database.table_names(spark)
    missing_tables = [
        table for table in MART_TABLES if table.name not in existing_names
    ]
    ddl = [
        dialect.create(table, table.name, dialect.rules(table))
        for table in missing_tables
    ]
    database.execute(
        spark,
        [*ddl, *dialect.comments(), *dialect.views(metric, peers, existing_names)],
    )


def export_star(
    star: StarSchema, database: Database, peers: Sequence[str] = PEERS
) -> DataFrame:
    """Export a mart to an empty database and return facts rejected for foreign key violations.

    Data is written to staging tables and published atomically in one transaction. If no mart
    tables exist yet, the staging tables are renamed, and the constraints, comments and view are
    added afterwards so that each index is built in bulk.
    """
    spark = star.facts.sparkSession
    dialect = database.dialect
    existing_names = database.table_names(spark)
    existing_tables = [table for table in MART_TABLES if table.name in existing_names]
    if any(
        database.id_range(spark, table).high is not None for table in existing_tables
    ):
        raise ValueError("A mart already exists in the database. Append to it instead.")
    valid_dfs = dict(
        zip(MART_TABLES, star._replace(facts=filter_known_members(star.facts, star)))
    )
    if existing_tables:
        _insert(spark, database, valid_dfs)
    else:
        with _staging_tables(spark, database, valid_dfs) as staging:
            renames = [
                dialect.rename(name, table.name) for table, name in staging.items()
            ]
            constraints = [
                f"ALTER TABLE {t.name} ADD {c}"
                for t in staging
                for c in dialect.rules(t)
            ]
            views = dialect.views(REPORT_METRIC, peers, existing_names)
            database.execute(
                spark, [*renames, *constraints, *dialect.comments(), *views]
            )
    is_unmatched = "period IS NULL OR service IS NULL OR group_name IS NULL"
    return (
        join_dimensions(star.facts, star, "left")
        .filter(is_unmatched)
        .select(*FACTS.columns)
    )


def append_staged(staged_df: DataFrame, database: Database) -> Load:
    """Append staged rows to the database, inserting dimension members and facts in one transaction.

    The returned ``Load`` includes skipped and held-back rows. Existing facts are not read, since
    foreign key constraints guarantee that none of them references an unknown member.
    """
    spark = staged_df.sparkSession
    dimensions = [
        materialize(database.read(spark, table), table.name) for table in DIMENSIONS
    ]
    existing_star = StarSchema(*dimensions, spark.createDataFrame([], FACTS.schema))
    last_fact_id = database.id_range(spark, FACTS).high or 0
    load = prepare_staged_load(staged_df, existing_star, last_fact_id=last_fact_id)
    _insert(
        spark, database, load.members | ({FACTS: load.facts} if load.has_facts else {})
    )
    return load


def _insert(
    spark: SparkSession, database: Database, table_dfs: Mapping[Table, DataFrame]
) -> None:
    with _staging_tables(spark, database, table_dfs) as staging:
        ordered_tables = [table for table in MART_TABLES if table in staging]
        database.execute(
            spark, [database.dialect.insert(t, staging[t]) for t in ordered_tables]
        )


@contextmanager
def _staging_tables(
    spark: SparkSession, database: Database, table_dfs: Mapping[Table, DataFrame]
) -> Iterator[dict[Table, str]]:
    """Stage each row exactly once and yield the staging table names. Drop leftover tables on exit."""
    created_names = set()

    def create_staging_table(table: Table) -> str:
        name = f"{table.name}_draft_{uuid.uuid4().hex[:8]}"
        database.execute(spark, [database.dialect.create(table, name)])
        created_names.add(name)
        return name

    def load_staging_table(table: Table) -> str:
        name = create_staging_table(table)
        with discarding_intermediates(spark):
            # Materialize at full parallelism so the connection limit applies only to the JDBC write.
            df, row_count = materialize_with_count(
                table_dfs[table].select(*table.columns), "outgoing"
            )
            database.append(df, name)
        # A task retried after its commit inserts duplicates, which the row count check detects.
        if (
            database.query(spark, f'SELECT COUNT(*) AS "n" FROM {name}').first().n
            == row_count
        ):
            return name
        deduped_name = create_staging_table(table)
        database.execute(
            spark, [f"INSERT INTO {deduped_name} SELECT DISTINCT * FROM {name}"]
        )
        return deduped_name

    try:
        yield {table: load_staging_table(table) for table in table_dfs}
    finally:
        remaining_names = created_names & database.table_names(spark)
        database.execute(
            spark, [f"DROP TABLE {name}" for name in sorted(remaining_names)]
        )
