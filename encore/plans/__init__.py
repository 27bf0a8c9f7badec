"""Whole jobs over a folder of tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the Parquet tables of
``data_dir`` (``plays``, ``tracks``, ``artists``, ``audio_features``, ``history_files``,
``lyrics_hits``, ``lyrics``) and returns one result. Jobs that save tables write them under the
session's shared folder (see :mod:`encore.session`) and return what they wrote, read back.
Constants ending in ``_SQL`` state the same result as DuckDB SQL over views of those tables and
serve as test oracles.
"""
