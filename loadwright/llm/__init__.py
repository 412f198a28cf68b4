"""Cleaning and preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator: a function of DataFrames with its own
parameters. :mod:`loadwright.llm.jobs` applies them to a folder of tables.
"""
