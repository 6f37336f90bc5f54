"""Operators that prepare large text collections for language-model training.

Every module holds one operator with a general interface, plus a query function of
``(spark, data_dir)`` that applies it to a whole table. Nothing else in the library
imports this subpackage.
"""
