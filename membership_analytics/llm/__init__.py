"""Preparation of language-model training data: text, vectors and web pages, as Spark jobs.

Each module holds one operator with a general interface (column names, parameters); ``queries``
applies them to the tables of a folder. Nothing else in the library imports this package.
"""
