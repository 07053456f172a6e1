"""Operators that prepare text for language-model training.

Each module holds one operator over a corpus DataFrame and the job that applies it to the
tables of a corpus folder. Nothing else in the library imports this subpackage.
"""
