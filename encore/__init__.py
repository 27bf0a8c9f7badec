"""encore: listening-history analytics as composable Spark DataFrame jobs.

Operators live in ``encore.operators`` and take DataFrames to DataFrames, so they chain with
``DataFrame.transform``. ``encore.sources`` reads and writes the raw export formats,
``encore.plans`` holds whole jobs over a folder of tables, and ``encore.streaming`` keeps the
same results up to date from files that keep arriving.
"""

from encore.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
