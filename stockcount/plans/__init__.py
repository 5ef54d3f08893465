"""Jobs that write tables: ingest, incremental merge, report marts, export."""
