"""Operators for preparing text and vectors as training data of language models.

Each module holds one operator with its own interface and, at its end, the
job ``name(spark, data_dir)`` that applies it to the input tables.
"""
