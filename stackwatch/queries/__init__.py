"""Built-in queries. Each takes a SparkSession and a directory containing the standard tables, and returns a DataFrame.

The queries run the operators, jobs and live views with their default settings. Job output is written to a
scratch directory; call the job directly to persist it.
"""
