"""DataFrame-to-DataFrame operators over plays and their catalogue tables.

Every operator takes ``keys``, the columns that identify a listener (``("listener_id",)`` by
default). Each grouping and window runs within ``keys``; ``keys=()`` treats the input as one
pooled history.
"""
