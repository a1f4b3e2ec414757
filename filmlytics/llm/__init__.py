"""Text-corpus operators for preparing language-model training data.

Each module holds one operator as a ``DataFrame -> DataFrame`` function and a
job that applies it to the tables of a folder.  Nothing else in the library
imports this package.
"""
