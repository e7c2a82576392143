"""Corpus preparation for language-model training: cleaning, deduplication, scoring, mixing, packing.

Every operator takes DataFrames and returns DataFrames. Where an operator works in
Python, it does so on Arrow batches inside Spark tasks, so the package must be
importable on the executors (``helpers.importable_on_workers`` sees to it for folders
the executors share; else install the package there or pass it with ``--py-files``).
"""
