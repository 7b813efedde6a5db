"""Sources and sinks: Parquet tables, workbook rows, CSV audience files, JDBC."""
