"""Preparing text corpora for language-model training, on Spark.

Each module holds one operator; ``jobs`` applies them to a folder of tables.
"""
