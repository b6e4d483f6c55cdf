"""Preparing text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames;
:mod:`voltlake.llm.jobs` applies them to the corpus tables of a folder.
Nothing else in the library imports this package.
"""
