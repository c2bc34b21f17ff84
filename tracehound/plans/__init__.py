"""End-to-end jobs. Each public job takes ``(spark, tables_dir)``: the folder holding the
input tables as ``<name>.parquet``; jobs that write take an output folder too, or make a
fresh one below the session's shared checkpoint folder."""
