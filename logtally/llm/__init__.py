"""Preparation of text corpora for language-model training.

Each module holds one operation on a DataFrame of texts or web pages; ``queries``
applies them to the standard tables. Nothing outside this subpackage imports it.
"""
