"""Preparing text corpora for language-model training.

Each module holds one operation as functions over DataFrames, and a job
``name(spark, tables_dir)`` that applies it to the landed tables.
"""
