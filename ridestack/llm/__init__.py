"""Operators that prepare text corpora for language-model training, as Spark jobs.

Nothing else in the library imports this package. Each module holds one operator with its own
general interface; `queries` binds the operators to a folder of Parquet tables.
"""
