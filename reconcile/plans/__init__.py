"""Named reconciliation jobs over a folder of Parquet tables.

Each job takes a `SparkSession` and the folder holding the tables and returns a lazy
`DataFrame`; nothing runs until the caller acts on it.
"""
