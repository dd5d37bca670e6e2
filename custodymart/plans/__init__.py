"""Batch jobs, with one package per subject area.

In each package, ``jobs.py`` defines the entry points. They take ``(spark, data_dir)``, plus ``out_dir`` if
they write tables. The other modules contain the transformations, which take DataFrames as input.

Each ``.sql`` file is a DuckDB reference query for the job of the same name. It is written for readability
rather than scale, so that anyone can verify a result without Spark. Jobs never run these queries.
"""
