"""Analytics jobs on the Silver layer. Each takes a ``SparkSession`` and a ``Source`` and returns a ``DataFrame``.

A trip is one row of the Silver rentals table. Trips are not deduplicated unless a job states
otherwise, and results are not rounded.
"""
