"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents, pages or vectors:
a general function that takes DataFrames, and a job function of
``(spark, folder)`` that applies it to a whole stored table.
"""
