"""Operators that prepare text corpora for language-model training.

Each module holds one operator on a table of documents (or web pages);
``jobs`` applies them with production parameters to the tables of a folder.
"""
