"""Readers, writers and catalog helpers."""

from ledgerlake.sources.catalog import (
    append_rows,
    create_table,
    create_table_as,
    drop_tables,
    list_databases,
    list_tables,
    run_sql,
    truncate_reload,
)
from ledgerlake.sources.conform import conform_schema
from ledgerlake.sources.documents import read_documents
from ledgerlake.sources.files import (
    append_csv,
    bulk_load_csv,
    export_report,
    read_csv_inferred,
    read_csv_typed,
    report_name,
    write_csv,
)
from ledgerlake.sources.jdbc import embedded_url, jdbc_transfer, read_jdbc, write_jdbc
from ledgerlake.sources.tables import read_table, scan_table, table_path
from ledgerlake.sources.versions import (
    append_record,
    current_version,
    current_versions,
    new_version,
    publish,
    read_current,
    read_records,
    read_tables,
    read_versions,
    replace_tables,
    write_data,
    write_version,
)

__all__ = [
    "append_csv",
    "append_record",
    "append_rows",
    "bulk_load_csv",
    "conform_schema",
    "create_table",
    "create_table_as",
    "current_version",
    "current_versions",
    "drop_tables",
    "embedded_url",
    "export_report",
    "jdbc_transfer",
    "list_databases",
    "list_tables",
    "new_version",
    "publish",
    "read_csv_inferred",
    "read_current",
    "read_csv_typed",
    "read_documents",
    "read_jdbc",
    "read_records",
    "read_table",
    "read_tables",
    "read_versions",
    "replace_tables",
    "report_name",
    "run_sql",
    "scan_table",
    "table_path",
    "truncate_reload",
    "write_csv",
    "write_data",
    "write_jdbc",
    "write_version",
]
