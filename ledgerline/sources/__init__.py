"""Table readers with declared schemas, landing-file scans and result sinks."""

from ledgerline.sources.files import (
    read_loan_csv,
    read_loan_json,
    to_json_records,
    write_json_records,
    write_parquet_new,
)
from ledgerline.sources.tables import SCHEMAS, read_table, table_path

__all__ = [
    "SCHEMAS",
    "read_loan_csv",
    "read_loan_json",
    "read_table",
    "table_path",
    "to_json_records",
    "write_json_records",
    "write_parquet_new",
]
