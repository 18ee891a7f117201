"""Catalog tables: where models are written and how they are replaced.

A :class:`Warehouse` resolves the schema of a model from the target and an
optional custom schema, creates schemas on demand and writes DataFrames as
catalog tables (plain, partitioned, bucketed or range-clustered). Parquet
tables have no row-level DML, so a table whose new state is computed from
its old state is written under a staging name first and then renamed over
the live one; the old table is dropped only after the new one is complete.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sparkmart.session import run_stamp


def generate_schema_name(target: str, default_schema: str, custom_schema: str | None) -> str:
    """Schema a model is written to.

    The custom schema in ``prod``, ``<default>_<custom>`` in any other target,
    and ``<default>`` when no custom schema is set. Readers use the same rule.
    """
    if not custom_schema:
        return default_schema
    if target == "prod":
        return custom_schema
    return f"{default_schema}_{custom_schema}"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """Schemas and tables of one target in the session catalog.

    ``location_root`` places newly created schemas under one folder; when it
    is None the catalog's default location is used. Existing schemas keep
    their location.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str = "prod",
        default_schema: str = "analytics",
        location_root: str | None = None,
    ):
        self.spark = spark
        self.target = target
        self.default_schema = default_schema
        self.location_root = location_root.rstrip("/") if location_root else None
        self._schemas: set[str] = set()

    @classmethod
    def for_session(
        cls, spark: SparkSession, target: str = "prod", default_schema: str = "analytics"
    ) -> Warehouse:
        """Warehouse under the session's shared warehouse folder.

        ``sparkmart.warehouse.root`` overrides the folder. New schemas get a
        folder per application, so a session with a fresh in-memory catalog
        never collides with table folders left by an earlier application.
        """
        root = spark.conf.get("sparkmart.warehouse.root", None)
        if not root:
            base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
            root = f"{base}/sparkmart_{run_stamp(spark)}"
        return cls(spark, target, default_schema, root)

    # -- names ---------------------------------------------------------------
    def schema_name(self, custom_schema: str | None = None) -> str:
        return generate_schema_name(self.target, self.default_schema, custom_schema)

    def relation(self, name: str, custom_schema: str | None = None) -> str:
        """Fully qualified ``schema.table`` for a model name."""
        if "." in name:
            return name
        return f"{self.schema_name(custom_schema)}.{name}"

    def ensure_schema(self, schema: str) -> None:
        """Create the schema if it is missing (once per warehouse object)."""
        if schema in self._schemas:
            return
        if self.location_root:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{schema}` "
                f"LOCATION {_sql_text(self.location_root + '/' + schema + '.db')}"
            )
        else:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}`")
        self._schemas.add(schema)

    def exists(self, relation: str) -> bool:
        return self.spark.catalog.tableExists(relation)

    def read(self, relation: str) -> DataFrame:
        return self.spark.table(relation)

    def refresh(self, relation: str) -> None:
        """Drop cached file listings of a table written through another session."""
        if self.exists(relation):
            self.spark.catalog.refreshTable(relation)

    # -- writes --------------------------------------------------------------
    def write(
        self,
        df: DataFrame,
        name: str,
        custom_schema: str | None = None,
        *,
        mode: str = "overwrite",
        partition_by: Sequence[str] | None = None,
        bucket_by: tuple[int, Sequence[str]] | None = None,
        sort_by: Sequence[str] | None = None,
        comment: str | None = None,
        column_comments: Mapping[str, str] | None = None,
    ) -> str:
        """Write ``df`` as a catalog table and return its qualified name.

        ``mode='overwrite'`` replaces the table in full, ``'append'`` adds rows.
        An existing table is replaced only once its new state is complete: the rows
        go to ``<name>__staging`` first, then the names are swapped and the old state is
        dropped. So ``df`` may read the old table, and a failure leaves it as it was.
        ``bucket_by=(n, cols)`` co-locates rows by key for shuffle-free joins;
        ``sort_by`` orders rows inside each bucket.
        """
        live = relation = self.relation(name, custom_schema)
        self.ensure_schema(relation.split(".")[0])
        if mode == "overwrite" and self.exists(live):
            relation = live + "__staging"
            self.drop(relation)
        writer = df.write.format("parquet").mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if bucket_by:
            n, cols = bucket_by
            writer = writer.bucketBy(n, *cols)
            if sort_by:
                writer = writer.sortBy(*sort_by)
        writer.saveAsTable(relation)
        if comment is not None or column_comments:
            self.comment(relation, comment, column_comments)
        if relation != live:
            self.swap(live, relation)
            self.drop(relation)
        return live

    def replace(
        self,
        df: DataFrame,
        name: str,
        custom_schema: str | None = None,
        *,
        partition_by: Sequence[str] | None = None,
    ) -> str:
        """Replace a table with a state that may have been computed from it."""
        return self.write(df, name, custom_schema, partition_by=partition_by)

    def insert_overwrite(self, df: DataFrame, relation: str) -> None:
        """Replace only the partitions present in ``df``; others stay untouched.

        Uses dynamic partition overwrite, set around the write on the session
        that runs it (the per-write option is ignored by ``insertInto``, and a
        streaming micro-batch carries its own session). Columns are matched by
        name before the positional insert.
        """
        columns = self.read(relation).columns
        with self._session_conf("spark.sql.sources.partitionOverwriteMode", "dynamic", df.sparkSession):
            df.select(*columns).write.insertInto(relation, overwrite=True)
        self.refresh(relation)

    def rename(self, old: str, new: str) -> None:
        self.spark.sql(f"ALTER TABLE {_quote(old)} RENAME TO {_quote(new)}")
        self.repair(new)

    def repair(self, relation: str) -> None:
        """Re-sync partition locations after a rename (no-op if unpartitioned)."""
        if self.partition_columns(relation):
            self.spark.sql(f"MSCK REPAIR TABLE {_quote(relation)} SYNC PARTITIONS")

    def partition_columns(self, relation: str) -> list[str]:
        return [c.name for c in self.spark.catalog.listColumns(relation) if c.isPartition]

    def drop_partition(self, relation: str, column: str, value) -> None:
        """Remove one partition with its files."""
        literal = "null" if value is None else _sql_text(str(value))
        self.spark.sql(f"ALTER TABLE {_quote(relation)} DROP IF EXISTS PARTITION (`{column}` = {literal})")

    def drop(self, relation: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {_quote(relation)}")

    def swap(self, live: str, staging: str) -> None:
        """Exchange two tables' names (blue-green publish).

        Three renames; each is a catalog operation, so readers see either the
        old or the new complete table, never a partial one. If the live table
        does not exist yet the staging table simply takes its name.
        """
        if not self.exists(live):
            self.rename(staging, live)
            return
        parked = live + "__swap"
        self.drop(parked)
        self.rename(live, parked)
        try:
            self.rename(staging, live)
        except AnalysisException:
            self.rename(parked, live)
            raise
        self.rename(parked, staging)

    def comment(
        self,
        relation: str,
        table_comment: str | None,
        column_comments: Mapping[str, str] | None = None,
    ) -> None:
        """Store table and column descriptions in the catalog."""
        if table_comment is not None:
            self.spark.sql(f"COMMENT ON TABLE {_quote(relation)} IS {_sql_text(table_comment)}")
        for column, text in (column_comments or {}).items():
            self.spark.sql(
                f"ALTER TABLE {_quote(relation)} ALTER COLUMN `{column}` COMMENT {_sql_text(text)}"
            )

    def set_property(self, relation: str, name: str, value: str) -> None:
        """Note a fact about a table in the catalog."""
        self.spark.sql(f"ALTER TABLE {_quote(relation)} SET TBLPROPERTIES ({_sql_text(name)} = {_sql_text(value)})")

    def property(self, relation: str, name: str) -> str | None:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {_quote(relation)}").where(F.col("key") == name).collect()
        return rows[0]["value"] if rows else None

    @contextmanager
    def _session_conf(self, key: str, value: str, session: SparkSession | None = None):
        session = session or self.spark
        old = session.conf.get(key, None)
        session.conf.set(key, value)
        try:
            yield
        finally:
            if old is None:
                session.conf.unset(key)
            else:
                session.conf.set(key, old)
