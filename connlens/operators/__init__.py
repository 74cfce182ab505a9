"""DataFrame-to-DataFrame operators over connection data.

Operators take the processed connections layout (``src``, ``dst``, ports,
``protocol``, ``conn_state``, byte counts, and ``ts`` where a time is needed)
and return lazy DataFrames.  None of them collects connection rows.
"""
