"""Preparation of text corpora for training language models.

One module per operator; each takes and returns DataFrames and ends with a
thin job of ``(spark, folder)`` over a folder of Parquet tables.
"""
