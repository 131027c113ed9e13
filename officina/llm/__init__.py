"""Operators that prepare a text corpus for training language models.

Each module holds one operator: its general functions, and a ``*_job`` function
of ``(spark, location)`` that applies it to a table of that folder. Rows may hold
nulls in any column, repeat, or carry further columns; each module says what
then comes out.
"""
