"""Operators for preparing language-model training data.

Each module holds one operator as functions from DataFrame to DataFrame, and
one query function ``(spark, folder) -> DataFrame`` that applies it to the
``documents`` table of a folder. Nothing outside this package imports it.
"""
