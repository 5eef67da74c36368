"""Preparation of text corpora for language-model training.

Each module is one operator on DataFrames; :mod:`shopledger.llm.jobs` applies
them to a folder of tables.  Nothing else in the library imports this package.
"""
