"""tarmac: punctuality analytics on Spark.

Monthly arrival statistics (one row per carrier, airport and month) flow
through three stored layers:

* raw archive ("bronze"): typed rows parsed from comma-separated exports;
* Silver: cleaned rows with rates, a severity band, the dominant delay cause
  and cause shares, stored partitioned by year;
* reports ("gold"): carrier and airport rankings, cause breakdowns and
  year-over-year trends.

Every step is a ``DataFrame -> DataFrame`` transformation made of Spark
built-ins, so Catalyst prunes columns, pushes filters to the Parquet scan and
plans partial aggregation before each shuffle.
"""

__all__ = ["schemas"]
