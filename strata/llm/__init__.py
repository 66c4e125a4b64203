"""Operators for preparing language-model training data on Spark.

Each module holds one operator on DataFrames of documents or embeddings;
``queries`` applies them to the stored tables.
"""
