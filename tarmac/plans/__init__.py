"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

Jobs read their inputs with :func:`tarmac.sources.tables.read_table`, do their work with the
operators, write what the job is defined to write under a fresh run folder of the session's
work area, and return the result as a DataFrame.
"""
