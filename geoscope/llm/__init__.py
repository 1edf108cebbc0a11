"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a DataFrame interface, and one job that
applies it to a folder of Parquet tables.  Nothing else in the library
imports this subpackage.
"""
