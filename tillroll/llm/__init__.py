"""Preparation of text corpora for model training, as Spark jobs.

Each module holds one operator that takes a DataFrame and names its columns;
``queries`` applies them to a ``documents`` table with production parameters.
Nothing outside this package depends on it.
"""
