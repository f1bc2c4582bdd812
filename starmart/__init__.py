"""starmart: a Spark-native retail invoice warehouse.

Raw invoice lines (landed Parquet or daily CSV files) are cleaned into typed
silver lines, loaded into a star schema (date, customer and product dimensions
around an invoice fact) and reported on. Every operator is a function from
DataFrames to a DataFrame, so Catalyst plans whole jobs end to end; the
``plans`` package wires the operators into the runnable jobs.
"""

__version__ = "0.1.0"
