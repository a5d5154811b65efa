"""Reports and batch jobs built from the operators.

Each report is a function from DataFrames to a lazy DataFrame, with a thin
``*_query(spark, folder)`` form that reads the Parquet tables from ``folder``.
"""
