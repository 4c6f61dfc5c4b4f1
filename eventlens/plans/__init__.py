"""Named jobs over the stored tables.

Each job takes a session and the folder holding the tables and returns the
result DataFrame; nothing is collected.  Jobs read only the columns they use,
and every filter reaches the Parquet scan.
"""
