"""Retail marts on Spark.

Turns an online shop's raw order, order-line, customer and product tables
into data marts: daily sales, RFM customer segments, ABC-XYZ product classes,
monthly cohort retention, z-score order anomalies and revenue forecasts,
together with the typed loads, partitioned writes and repeatable refreshes
that keep them current. Every analysis is a DataFrame function; the
`plans.jobs` module wraps each one as a job over a folder of raw files.
"""

__version__ = "0.1.0"
