"""Preprocessing of text and embedding corpora for language model training.

Operators take and return DataFrames, and ``jobs`` applies each of them to the tables in a data folder.
The rest of the library does not depend on this subpackage.
"""
