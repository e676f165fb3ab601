"""Operators that prepare text corpora for training language models.

Nothing else in riskloom imports this package. Unlike the rest, most of it runs NumPy inside tasks.
"""
