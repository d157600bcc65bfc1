"""cohortlens: product analytics on Spark.

From a user table and an event log, compute daily and monthly active users,
stickiness, signup-cohort retention, monthly churn, activation funnels by
segment and dashboard-ready KPI tables. Every metric is a function from
DataFrames to a lazy DataFrame built from Spark's own operators.
"""

__version__ = "0.1.0"
