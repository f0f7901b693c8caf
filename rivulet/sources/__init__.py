"""Sources and sinks: landed Parquet, delimited text, XML, JDBC and image files."""
