"""Preparation of text corpora for training language models.

Each module holds one operator as a function over DataFrames, and a thin job
``(spark, tables_dir) -> DataFrame`` that applies it to the stored tables.
"""
