"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents or vectors.  ``queries``
applies them, with production parameters, to the tables of a folder.  Nothing
else in the library imports this package.
"""
