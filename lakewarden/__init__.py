"""Change-data-capture cleansing and data-quality checks on Spark.

Decode database change events, consolidate repeated and out-of-order updates,
tag each record with the first rule it breaks, route clean and defective rows
to separate tables, and detect the common order defects. The same DataFrame
functions serve batch jobs over a landed feed and Structured Streaming jobs.
"""
