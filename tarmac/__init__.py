"""tarmac: airline on-time delay analytics on Apache Spark.

Reads flight records (as a table, as CSV files, or as lines of files dropped into a landing
folder), cleans them, computes mean delays per airline by origin, month, weekday, year and
route, saves and publishes the results, and serves lookups and chart payloads on top.
"""
