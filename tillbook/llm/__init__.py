"""Operators that prepare text, web pages and embeddings as training data.

Each module holds one operator (DataFrame in, DataFrame out) and the job that
applies it to a table of a data folder. Nothing outside this package imports it.
"""
