"""Preparing text corpora for language-model training.

Each module holds one operator: a general function over DataFrames and a job
that applies it to a folder of tables. Nothing else in the library imports
this package.
"""
