"""Video engagement analytics on PySpark: from captured API responses to a star schema and reports.

``functions`` builds column expressions, ``operators`` provides DataFrame transformations and
``sources`` handles storage I/O. ``plans`` and ``streaming`` compose them into jobs.
"""
