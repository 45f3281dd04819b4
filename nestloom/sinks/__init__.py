"""Output sinks: keyed Parquet tables, sync watermarks and bulk files."""
