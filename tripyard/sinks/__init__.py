"""Writers: Parquet datasets and layouts, catalog tables and views, JDBC, message logs."""
