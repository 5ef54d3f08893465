"""Readers of the raw logs and writers of result tables."""

from stockcount.sources.raw_logs import (
    SchemaMismatch, check_schema, malformed_records, read_cc_counts, read_sbc_counts,
    read_workers, read_log_tables)
from stockcount.sources.marts import export_mart
