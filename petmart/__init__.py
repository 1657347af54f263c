"""petmart: a Spark-native sales mart for pet-shop extracts.

The library lands wide CSV sales extracts as text, converts them into typed rows,
builds a star schema (five entity dimensions, a date dimension and a sales fact)
and computes six sales reports that can be published to versioned tables, JSON
files, a relational database or a columnar store over HTTP.

Every step is a DataFrame-to-DataFrame function that Spark plans and distributes;
the job functions in ``petmart.plans`` and ``petmart.streaming`` wire them to
tables stored as Parquet.
"""

__version__ = "0.1.0"
