"""Preparing text for language-model training: filtering, deduplication, tokenising, formatting and archives.

Each module holds one operator as a ``DataFrame -> DataFrame`` function with its
own parameters, and a thin ``*_report`` job that applies it to a whole table of
one source folder.  Nothing outside this package depends on it.
"""
