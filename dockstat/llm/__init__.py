"""Preparation of text corpora for language-model training.

Every module holds one operation on a table of texts, pages or vectors; ``queries`` has
one ``(spark, tables_dir)`` function for each. Nothing else in the library imports this
subpackage.
"""
