"""Jobs and reports for the study. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that write files also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module holds the equivalent DuckDB SQL for its companion module.
"""
