"""Reading and writing tables: declared-schema Parquet reads, CSV bulk load and
export, appends, reloads and versioned multi-table commits."""
