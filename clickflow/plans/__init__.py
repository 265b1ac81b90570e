"""Whole jobs over a folder of tables.

Each job takes ``(spark, tables_dir)``, reads the Parquet tables it needs from
that folder and returns a DataFrame; nothing is collected to the driver.
"""
