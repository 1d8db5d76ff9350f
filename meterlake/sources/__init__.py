"""Sources and sinks: Parquet tables, CSV uploads, the catalog and the synthetic generator."""
