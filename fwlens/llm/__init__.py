"""Operators that prepare text for language-model training.

Each module holds one operator over DataFrames and the job that runs it on a
folder of tables.  Nothing outside this package imports it.
"""
