"""End-to-end jobs.

Every job takes a SparkSession and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns its result as a DataFrame.  Jobs
that also write files put them below the session's shared work folder.
"""
