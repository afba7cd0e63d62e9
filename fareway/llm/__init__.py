"""Preparation of text corpora for language-model training.

Each module holds one operation as a function of DataFrames, followed by a
job of ``(spark, root)`` that applies it to a whole table.
"""
