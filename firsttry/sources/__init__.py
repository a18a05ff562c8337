"""Log readers and result writers for Parquet tables, TSV files and output folders."""
