"""Operators that prepare text corpora for training language models.

Each module takes DataFrames of documents and returns DataFrames; ``queries``
holds the jobs that apply them to whole tables.
"""
