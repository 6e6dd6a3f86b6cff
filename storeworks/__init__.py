"""Spark analytics for maintenance work across a chain of stores.

Store managers raise service tasks, the office assigns contractors
(specialists) and HR recruits when nobody fits.  This package loads and
validates the domain tables, serves the three work queues, matches tasks to
specialists, applies lifecycle commands in bulk, analyses the status log in
batch and streaming form, and produces reports on workload and process health.

Every operator is a function from DataFrames to a lazy DataFrame, so Catalyst
plans the whole query; nothing is collected to the driver.
"""

__version__ = "0.1.0"
