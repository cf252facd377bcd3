"""Operators for preparing text corpora for language-model training.

Each module holds one operator over a DataFrame of documents; ``queries``
holds the jobs that apply them to stored tables.
"""
