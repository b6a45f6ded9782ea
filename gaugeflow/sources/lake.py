"""Layered Parquet tables registered in Spark's catalog.

Every write goes to a fresh version folder; only after the write has
committed does the catalog table switch to it. A failed or interrupted write
therefore never leaves a half-written table visible, and readers of the
previous version are not disturbed. Column comments travel with the data
(Parquet keeps field metadata) and the table comment is set on every switch,
so both survive overwrites.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gaugeflow.sources.storage import children

LAYERS = ("bronze", "silver", "gold")


class SchemaMismatch(ValueError):
    """Raised when an overwrite would silently change a table's schema."""


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables (``spark.checkpoint.dir``)."""
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def _signature(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def with_comments(df: DataFrame, comments: dict[str, str] | None) -> DataFrame:
    """Attach column comments as field metadata; other metadata is kept."""
    if not comments:
        return df
    out = df
    for field in df.schema.fields:
        if field.name in comments:
            meta = dict(field.metadata)
            meta["comment"] = comments[field.name]
            out = out.withMetadata(field.name, meta)
    return out


@dataclass
class Lake:
    """Tables of the bronze, silver and gold layers under ``root``.

    ``namespace`` prefixes the catalog databases (``<namespace>_bronze`` and
    so on) so that several lakes can share one catalog.
    """

    spark: SparkSession
    root: str
    namespace: str = "gaugeflow"

    @classmethod
    def fresh(cls, spark: SparkSession, base: str | None = None) -> "Lake":
        """A new, empty lake in the shared folder (or ``base``)."""
        tag = uuid.uuid4().hex[:12]
        base = (base or shared_folder(spark)).rstrip("/")
        return cls(spark, f"{base}/gaugeflow-lake-{tag}", f"gf{tag}")

    def qualified(self, layer: str, table: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.namespace}_{layer}.{table}"

    def exists(self, layer: str, table: str) -> bool:
        name = self.qualified(layer, table)
        return self.spark.catalog.tableExists(name) or self._recover(layer, table, name)

    def _recover(self, layer: str, table: str, name: str) -> bool:
        """Register the latest committed version that an earlier session left in the lake's folder."""
        folder = f"{self.root}/{layer}/{table}"
        for version in reversed(children(self.spark, folder)):
            if "_SUCCESS" in children(self.spark, f"{folder}/{version}"):
                path = f"{folder}/{version}"
                self._publish(layer, name, path, self.spark.read.parquet(path).schema, None, table)
                return True
        return False

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.qualified(layer, table))

    def location(self, layer: str, table: str) -> str:
        rows = (
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(layer, table)}")
            .where("col_name = 'Location'")
            .collect()
        )
        return rows[0]["data_type"]

    def write(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        *,
        replace_schema: bool = False,
        comment: str | None = None,
        column_comments: dict[str, str] | None = None,
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the table as now stored.

        Without ``replace_schema`` an existing table must keep its column
        names and types; Parquet itself would accept any schema silently.
        """
        name = self.qualified(layer, table)
        if self.exists(layer, table) and not replace_schema:
            old = _signature(self.spark.table(name).schema)
            new = _signature(df.schema)
            if old != new:
                raise SchemaMismatch(f"{name}: stored {old} but writing {new}")
        if column_comments is None and self.exists(layer, table):
            column_comments = self.column_comments(layer, table)
        df = with_comments(df, column_comments)
        path = f"{self.root}/{layer}/{table}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        self._publish(layer, name, path, df.schema, comment, table)
        return self.read(layer, table)

    def _publish(self, layer, name, path, schema, comment, table) -> None:
        db = name.split(".")[0]
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
        if comment is None and self.spark.catalog.tableExists(name):
            comment = self.spark.catalog.getTable(name).description
        if self.spark.catalog.tableExists(name):
            old = _signature(self.spark.table(name).schema)
            if old == _signature(schema):
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
                if comment != self.spark.catalog.getTable(name).description:
                    self._comment_table(name, comment)
                self._comment_columns(name, schema)
                return
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.catalog.createTable(
            name, path=path, source="parquet", schema=schema, description=comment
        )

    def _comment_table(self, name: str, comment: str | None) -> None:
        if comment is not None:
            self.spark.sql(f"COMMENT ON TABLE {name} IS {_sql_text(comment)}")

    def _comment_columns(self, name: str, schema: T.StructType) -> None:
        stored = {c.name: c.description for c in self.spark.catalog.listColumns(name)}
        for f in schema.fields:
            text = f.metadata.get("comment")
            if text is not None and stored.get(f.name) != text:
                self.spark.sql(f"ALTER TABLE {name} ALTER COLUMN {f.name} COMMENT {_sql_text(text)}")

    def set_column_comments(self, layer: str, table: str, comments: dict[str, str]) -> None:
        """Set column comments in the catalog; reapplied by every later write."""
        name = self.qualified(layer, table)
        present = {f.name for f in self.spark.table(name).schema.fields}
        for col, text in comments.items():
            if col in present:
                self.spark.sql(f"ALTER TABLE {name} ALTER COLUMN {col} COMMENT {_sql_text(text)}")

    def set_table_comment(self, layer: str, table: str, comment: str) -> None:
        self._comment_table(self.qualified(layer, table), comment)

    def column_comments(self, layer: str, table: str) -> dict[str, str]:
        cols = self.spark.catalog.listColumns(self.qualified(layer, table))
        return {c.name: c.description for c in cols if c.description is not None}

    def table_comment(self, layer: str, table: str) -> str | None:
        return self.spark.catalog.getTable(self.qualified(layer, table)).description

    def tables(self) -> list[tuple[str, str]]:
        """``(layer, table)`` of every table written so far."""
        out = []
        for layer in LAYERS:
            db = f"{self.namespace}_{layer}"
            if self.spark.catalog.databaseExists(db):
                out += [(layer, t.name) for t in self.spark.catalog.listTables(db)]
        return out


def _sql_text(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
