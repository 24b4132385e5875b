"""Operators for preparing language-model training text.

Each module holds one operator with its own interface and the query that
applies it to a folder of Parquet tables.  Nothing outside this package
imports it.

Functions that run in Python workers are pickled by value, so executors need
NumPy and pyarrow but not this package.
"""

from tickwise.session import send_by_value

send_by_value(__name__)
