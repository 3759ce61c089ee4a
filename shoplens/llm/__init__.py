"""Preparation of text, vectors and web pages for language-model training.

Each module holds one operator: a function over DataFrames (or a model with
``fit`` and a column function) with its own column names and parameters.
``queries`` applies them to the tables of a corpus folder.
"""
