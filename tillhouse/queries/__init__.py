"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The datasets are listed in ``tillhouse.sources.datasets``. Queries never modify them: those that load, merge or
export run the actual job against a new warehouse in scratch space and return what the job wrote there.
"""
