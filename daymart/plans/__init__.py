"""Named queries: each takes a SparkSession and an input directory, and returns a DataFrame.

Queries wire the input tables to the models and jobs and never modify the inputs. Those that write
tables accept a ``warehouse_dir`` and default to a new temporary warehouse. Each subpackage defines
its queries in ``queries.py``, alongside their SQL equivalents.
"""
