"""Built-in jobs. Each takes a session and a folder of exported tables and returns a DataFrame.

The export is read-only. Jobs write any output to ``target``, which defaults to a new folder under
the cluster's checkpoint directory. ``sql/`` holds DuckDB reference queries for most jobs, which
the tests use to verify results.
"""
