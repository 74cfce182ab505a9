"""connlens: Spark-native analysis of network connection logs.

The library reads Zeek connection logs (typed records, raw log text or earlier
processed CSV exports), enriches both ends of every connection with an IP
reputation and a country, summarises traffic by address, port, protocol,
country and time, flags likely SYN floods from the ratio of failed to
established connections, and scores every connection with a distributed
isolation forest.

Every operator is a function from DataFrames to a DataFrame and stays lazy;
the ``plans`` package composes them into whole jobs that read a folder of
Parquet tables, and ``streaming`` holds the incremental variants.
"""

__version__ = "0.1.0"
