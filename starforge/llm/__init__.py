"""Operators that prepare text corpora for training language models.

Every operator works on a table of documents with an integer id and a text. Null and empty
texts are valid documents everywhere. Operators that add columns to their input replace
columns of the same name and keep all others.
"""
