"""Operators for preparing language-model training data.

Each module holds one operator: a general function over DataFrames, and a query of
``(spark, source_dir)`` that applies it to a whole source table.  Functions that run inside Python
workers are shipped by value, so executors need numpy, pandas and pyarrow but not this package.
"""

from starmart.session import ship_by_value

ship_by_value(__name__)
