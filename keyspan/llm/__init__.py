"""Operators for preparing language-model training data, as Spark jobs.

Each module holds one operator with its own interface over any DataFrame;
``queries`` applies them to a folder of tables. ``columns``, ``words``,
``storage`` and ``components`` are shared helpers.
"""
