"""A Parquet table in the session catalog, and the SQL statements that write to it.

Spark commits partitions one at a time, so an application that crashes mid-commit can leave one without files.
Writers therefore save the data at risk to a companion table first. A merge saves row versions to ``staging``,
and the next merge includes them. Any other rewrite journals its result, which ``recover`` applies. Every
writer runs recovery first, except that a full overwrite discards both the staging table and the journal.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, when, xxhash64
from pyspark.sql.types import StructType

from quotekeep.functions.conditions import null_safe_isin, quoted
from quotekeep.session import create_local_df
from quotekeep.sources.files import list_files

WRITE_MODES = ("append", "overwrite", "empty_only")

# Set the overwrite mode per write, so that the session config is neither relied on nor modified.
_OVERWRITE_CLAUSE = "OVERWRITE IDENTIFIER(:table) WITH (partitionOverwriteMode = '{}')"


@dataclass(frozen=True)
class Table:
    """A table's name and layout. Writes match columns by name and create the table if needed.

    Attributes:
        partition_by: partition columns. Methods that take partition values expect values of the
            first column.
        cluster_by: columns by which the files of a partition are range-partitioned and sorted, so
            that readers can skip most files and row groups.
        location: URI or absolute path of an external table; if omitted, the catalog chooses one. Existing
            files are registered with the table, which lets it outlive a session that has no metastore.
        is_summary: whether each partition holds only a few rows, regardless of the source data size.
    """

    spark: SparkSession
    name: str
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    location: str | None = None
    is_summary: bool = False

    def companion(self, suffix: str) -> "Table":
        """Return an unpartitioned table with ``suffix`` appended to this table's name and location."""
        location = self.location and f"{self.location.rstrip('/')}__{suffix}"
        return Table(self.spark, f"{self.name}__{suffix}", location=location)

    @property
    def staging(self) -> "Table":
        """The staging table that holds a merge's rows until the merge completes."""
        return self.companion("merge_staging")

    def exists(self) -> bool:
        """Return whether the table is registered in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def was_written(self) -> bool:
        """Return whether the table is in the catalog, or an earlier session left rows at its location."""
        if self.exists():
            return True
        has_files = bool(self.location and list_files(self.spark, self.location))
        return has_files and not self.spark.read.parquet(self.location).isEmpty()

    def create_if_absent(self, schema: StructType) -> bool:
        """Create the table if it does not exist. Returns whether it may already contain rows."""
        if self.exists():
            return True
        statement = f"CREATE TABLE IDENTIFIER(:table) ({schema.toNullable().toDDL()}) USING parquet"
        if self.partition_by:
            statement += (
                f" PARTITIONED BY ({', '.join(map(quoted, self.partition_by))})"
            )
        if not self.location:
            self._run(statement)
            return False
        # An empty append creates the directory if it is missing and leaves existing data unchanged.
        create_local_df(self.spark, [], schema).write.mode("append").partitionBy(
            *self.partition_by
        ).parquet(self.location)
        self._run(f"{statement} LOCATION :location", location=self.location)
        if self.partition_by:
            self.spark.catalog.recoverPartitions(self.name)
        return True

    def read(self) -> DataFrame:
        """Refresh and read the table, so that writes from other sessions are visible."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def read_partitions(self, partition_values: Collection) -> DataFrame:
        """Read the given partitions without listing any other files. ``None`` selects the null partition."""
        return self.read().filter(
            null_safe_isin(self.partition_by[0], partition_values)
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files."""
        self.recover()
        self._insert("INTO IDENTIFIER(:table)", df)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table and discard data saved by interrupted writers. ``df`` must not read from the table."""
        for companion in (*self._journal, self.staging) if self.partition_by else ():
            if companion.was_written():
                companion.drop()
        self._insert(_OVERWRITE_CLAUSE.format("static"), df)

    def replace_partitions(self, df: DataFrame, unsplit: Collection = ()) -> None:
        """Dynamically overwrite the partitions present in ``df``, leaving all others untouched.

        New files are committed only after every task has succeeded, so ``df`` may read from this
        table. The write is not journaled: the caller must be able to write the same rows again. The
        ``unsplit`` partitions are known to be small and are written as one file each.
        """
        self._insert(_OVERWRITE_CLAUSE.format("dynamic"), df, unsplit)

    def rewrite_partitions(
        self, partition_values: Collection, df: DataFrame, unsplit: Collection = ()
    ) -> None:
        """Overwrite the given partitions with ``df``, using a journal so that a crash loses no data.

        The data is journaled first, followed by an intent row listing the partitions. The table is untouched
        until that row exists. From then on the rewrite counts as committed, and ``recover`` can complete it.
        """
        if not partition_values:
            return
        intent_table, content_table = self._journal
        key_type = df.schema[self.partition_by[0]].dataType.simpleString()
        content_table.overwrite(df)
        intent_table.overwrite(
            create_local_df(
                self.spark,
                [(list(partition_values), list(unsplit))],
                f"named array<{key_type}>, unsplit array<{key_type}>",
            )
        )
        self.recover()

    def recover(self) -> None:
        """Complete an interrupted rewrite. Call this before reading rows that will be written back."""
        intent_table, content_table = self._journal
        if not self.partition_by or not intent_table.was_written():
            return
        for target_partitions, unsplit in intent_table._adopted().collect():
            df = content_table._adopted()
            self.replace_partitions(df, unsplit=unsplit)
            written_partitions = {
                row[0] for row in df.select(self.partition_by[0]).distinct().collect()
            }
            self.empty_partitions(set(target_partitions) - written_partitions)
        intent_table.drop()
        content_table.drop()

    def load(self, df: DataFrame, mode: str) -> bool:
        """Write ``df`` using one of ``WRITE_MODES``. Returns ``False`` if ``empty_only`` finds existing rows."""
        if mode not in WRITE_MODES:
            raise ValueError(f"write mode must be one of {WRITE_MODES}, not {mode!r}")
        if mode == "empty_only":
            self.create_if_absent(df.schema)
            self.recover()
            if any(
                table.was_written() and not table._adopted().isEmpty()
                for table in (self, self.staging)
            ):
                return False
        if mode == "overwrite":
            self.overwrite(df)
        else:
            self.append(df)
        return True

    def empty_partitions(self, partition_values: Collection) -> None:
        """Delete all rows from the given partitions, which ``replace_partitions`` cannot do."""
        column = self.partition_by[0]
        partition_spec = f"PARTITION ({quoted(column)} = :value)"
        for value in (
            None if value is None else str(value) for value in partition_values
        ):
            if self.location:
                # Dropping an external partition leaves its files behind, and a later session would register them again.
                self.spark.sql(
                    f"INSERT {_OVERWRITE_CLAUSE.format('static')} {partition_spec} SELECT * FROM {{nothing}}",
                    args={"table": self.name, "value": value},
                    nothing=self._no_rows().drop(column),
                )
            else:
                self._run(
                    f"ALTER TABLE IDENTIFIER(:table) DROP IF EXISTS {partition_spec}",
                    value=value,
                )

    def truncate(self) -> None:
        """Delete all rows. Unlike TRUNCATE TABLE, this also works for external tables."""
        self.overwrite(self._no_rows())

    def drop(self) -> None:
        """Drop the table and delete its rows, which DROP TABLE alone would leave behind for an external table."""
        if self.location:
            self._adopted()
            self.truncate()
        self._run("DROP TABLE IDENTIFIER(:table)")

    @property
    def _journal(self) -> tuple["Table", "Table"]:
        """The journal tables of a rewrite: its target partitions, and their new content."""
        return self.companion("rewrite_intent"), self.companion("rewrite_content")

    def _adopted(self) -> DataFrame:
        """Read a table that ``was_written``, registering it in this session's catalog first if needed."""
        if not self.exists():
            self.create_if_absent(self.spark.read.parquet(self.location).schema)
        return self.read()

    def _insert(
        self, target_clause: str, df: DataFrame, unsplit: Collection = ()
    ) -> None:
        self.create_if_absent(df.schema)
        df = self._laid_out(df, unsplit)
        df.sparkSession.sql(
            f"INSERT {target_clause} BY NAME SELECT * FROM {{rows}}",
            args={"table": self.name},
            rows=df,
        )

    def _laid_out(self, df: DataFrame, unsplit: Collection) -> DataFrame:
        """Repartition ``df`` so that each table partition gets few files and skewed ones are split across tasks."""
        if self.cluster_by:
            # The hash acts as a salt, so that a company with very many rows can be split across ranges.
            range_key = struct(*self.cluster_by, xxhash64(*map(quoted, df.columns)))
            if unsplit:
                range_key = when(
                    ~null_safe_isin(self.partition_by[0], unsplit).eqNullSafe(True),
                    range_key,
                )
            partitioned_df = df.repartitionByRange(*self.partition_by, range_key)
            return partitioned_df.sortWithinPartitions(
                *self.partition_by, *self.cluster_by
            )
        if self.is_summary:
            return df.repartition(
                self.spark.sparkContext.defaultParallelism, *self.partition_by
            )
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def _no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema, without scanning the table."""
        return create_local_df(self.spark, [], self.spark.table(self.name).schema)

    def _run(self, statement: str, **args) -> None:
        self.spark.sql(statement, args={"table": self.name, **args})
