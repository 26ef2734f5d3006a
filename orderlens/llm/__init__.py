"""Preparation of text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames.  Rows that
lack a text count as empty texts unless an operator says otherwise, extra
columns never matter, and repeated rows are judged one by one.
"""
