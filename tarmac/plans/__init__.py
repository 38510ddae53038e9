"""Jobs over a folder of tables, each taking (spark, tables_dir) and returning a DataFrame."""
