"""Repeat-purchase analytics on Spark.

From order histories and a product catalogue: validate the inputs against
their contracts, measure data quality, detect label leakage, build one
labelled feature row per (shopper, product), split and preprocess the rows,
train and score classifiers with Spark MLlib, compute exact ranking and
per-basket metrics, and compare runs on a leaderboard. Every operator is a
function from DataFrames to a DataFrame, so jobs compose into one plan.
"""

__version__ = "0.1.0"
