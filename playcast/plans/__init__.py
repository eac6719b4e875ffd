"""Named queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries that write output use a new directory under the session's checkpoint directory. To set the
output paths yourself, use ``playcast.jobs`` and ``playcast.streaming`` or the command line.
"""
