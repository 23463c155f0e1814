"""Operators that prepare text corpora and embeddings for model training.

Each module holds one operator with its own interface; :mod:`eddy.llm.queries`
applies them to the tables of a folder. Nothing else in the library imports
this subpackage.
"""
