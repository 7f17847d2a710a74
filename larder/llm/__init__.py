"""Preparing text corpora for language-model training.

Each module holds one operator with its general interface and one thin query
taking ``(spark, folder)`` that runs it over a whole table of that folder.
Nothing outside this subpackage imports it.
"""
