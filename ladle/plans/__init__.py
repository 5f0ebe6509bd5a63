"""The batch jobs. Each is a function of a session and the ``Source`` of its tables.

Jobs that store tables also take an ``output_dir``. Beside each module, ``<module>_sql`` states
the same results in plain DuckDB SQL, written for clarity alone; the tests compare the two.
"""
