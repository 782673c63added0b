"""starmart: a PySpark library that turns raw visitor-arrival files into a checked star-schema mart.

The library stages raw batches whose schemas drift, profiles tables in a fixed number of passes,
cleans and types columns from declarative rules, builds one fact and seven dimensions, checks each
table against its contract before it is published, and answers analytical questions over the mart.
Every operator is a lazy function over a ``DataFrame`` or ``Column``; only sinks and jobs run Spark
actions.  Nothing changes session settings, so code behaves the same with ANSI mode on or off.
"""

__version__ = "0.1.0"
