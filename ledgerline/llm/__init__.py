"""Operators for preparing text corpora that train language models.

Each module holds one operator with its own general interface; `queries`
applies them to whole tables. Nothing outside this package depends on it.
"""
