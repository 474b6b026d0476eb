"""feedlink: clean, link, integrate and analyse multi-platform restaurant feeds on Spark.

The library turns raw listing, menu, review and sentiment feeds of two food-delivery
platforms into one consistent relational model (restaurants, dishes, reviews, users,
districts, cities, food types, per-platform ratings, feedback labels), checks its
integrity and computes descriptive statistics over it. Every step is a DataFrame
transformation that Catalyst plans and executors run; nothing is collected to the driver.

Packages:

- ``feedlink.sources``: declared schemas, ordered readers and CSV/Parquet sinks.
- ``feedlink.functions``: column expressions for numbers, ids, text, places and dates.
- ``feedlink.operators``: reusable DataFrame operators (keep-first, linkage, id assignment,
  integrity checks, statistics, connected components).
- ``feedlink.plans``: the restaurant domain: rule data, cleaners, integration stages,
  reports, analytics and whole jobs.
- ``feedlink.streaming``: Structured Streaming ingestion of reviews and labels.
"""

__version__ = "0.1.0"
