"""Register a warehouse's eight tables and two views in the Spark catalog.

The tables are external and point at the subdirectories of one version, so unpublished runs are never
visible. The views are stored as SQL over those tables. Querying them does not require this package.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Mapping

from linernotes import descriptions
from linernotes.errors import LinerNotesError
from linernotes.operators.view_sql import VIEWS, build_view_sql
from linernotes.schemas import WAREHOUSE_TABLES, Table
from linernotes.sources.files import Location
from linernotes.sources.layout import TableFiles, quote_sql_string, build_storage_clause

_OWNER = "linernotes.warehouse"
_BUCKETS = "linernotes.buckets"


def _heading(name: str, columns: Iterable[str], storage_clause: str = "") -> str:
    """Build the DDL that follows the name in ``CREATE TABLE`` or ``CREATE VIEW``, with table and column comments."""
    comments = {
        column: descriptions.column_description(name, column.split()[0])
        for column in columns
    }
    column_defs = (
        f"{column} COMMENT {quote_sql_string(comment)}"
        for column, comment in comments.items()
    )
    return f"({', '.join(column_defs)}) {storage_clause} COMMENT {quote_sql_string(descriptions.TABLE_DESCRIPTIONS[name])}"


class CatalogNamespace:
    """Manages the tables and views in one catalog namespace for the warehouse at ``root``."""

    def __init__(self, root: Location, namespace: str):
        if not re.fullmatch(r"[A-Za-z_]\w*", namespace, re.ASCII):
            raise ValueError(
                f"a namespace consists of letters, digits and underscores, unlike {namespace!r}"
            )
        self.spark = root.spark
        self.namespace = namespace
        # Hash the path because Spark redacts property values that contain words like "token".
        self._owner = hashlib.sha256(root.qualified().encode()).hexdigest()

    def are_ours(self) -> bool:
        """Return whether any of the tables exists in this session's catalog and is still owned by this warehouse."""
        return any(
            self._properties(table).get(_OWNER) == self._owner
            for table in WAREHOUSE_TABLES
        )

    def check_replaceable(self) -> None:
        """Refuse a namespace in which one of the names is a managed table, whose data would go with it."""
        for name in descriptions.TABLE_DESCRIPTIONS:
            if self._kind(name) == "MANAGED":
                raise LinerNotesError(
                    f"{self.namespace}.{name} is a managed table; replacing it would delete its data"
                )

    def create(self, files_by_table: Mapping[str, TableFiles]) -> None:
        """Create or replace all tables and views. Other objects in the namespace are left untouched."""
        self.check_replaceable()
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.namespace}")
        for table in WAREHOUSE_TABLES:
            table_files = files_by_table[table.name]
            ddl = _heading(
                table.name,
                map(" ".join, table.columns.items()),
                build_storage_clause(table, table_files),
            )
            properties = (
                f"'{_OWNER}' = '{self._owner}', '{_BUCKETS}' = '{table_files.buckets}'"
            )
            self._drop(table.name)
            self.spark.sql(
                f"CREATE TABLE {self.namespace}.{table.name} {ddl} TBLPROPERTIES ({properties})"
            )
        for name, view in VIEWS.items():
            ddl = _heading(name, (column.split()[-1] for column in view.columns))
            view_sql = build_view_sql(
                view, self.namespace, files_by_table["reviews"].buckets
            )
            self._drop(name)
            self.spark.sql(f"CREATE VIEW {self.namespace}.{name} {ddl} AS {view_sql}")

    def point_at(self, files_by_table: Mapping[str, TableFiles]) -> None:
        """Update the table locations, or recreate everything if a table's owner or bucket count does not match."""
        for table in WAREHOUSE_TABLES:
            properties = self._properties(table)
            if (properties.get(_OWNER), properties.get(_BUCKETS)) != (
                self._owner,
                str(files_by_table[table.name].buckets),
            ):
                return self.create(files_by_table)
        for name, (pattern, _) in files_by_table.items():
            self.spark.sql(
                f"ALTER TABLE {self.namespace}.{name} SET LOCATION {quote_sql_string(pattern)}"
            )

    def _kind(self, name: str) -> str | None:
        full_name = f"{self.namespace}.{name}"
        catalog = self.spark.catalog
        return (
            catalog.getTable(full_name).tableType
            if catalog.tableExists(full_name)
            else None
        )

    def _drop(self, name: str) -> None:
        if table_type := self._kind(name):
            self.spark.sql(
                f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {self.namespace}.{name}"
            )

    def _properties(self, table: Table) -> dict[str, str]:
        full_name = f"{self.namespace}.{table.name}"
        if not self.spark.catalog.tableExists(full_name):
            return {}
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {full_name}").collect())
