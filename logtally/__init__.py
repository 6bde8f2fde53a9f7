"""Per-batch word counting over partitioned message logs, built on Spark.

The package reads messages from Kafka or from archived Parquet copies of a log,
decodes and tokenizes them exactly as the word-count job does, counts words per
micro-batch, writes the counts without empty or excess files, and keeps an offset
ledger that lets a stopped job resume without losing or repeating messages.

Layout:

* ``sources``   readers for the message archive, the ledger, legacy tables and Kafka
* ``functions`` column expressions: UTF-8 repair, tokenizing, time windows
* ``operators`` DataFrame to DataFrame building blocks (dedup, counts, range joins,
                per-partition sequence logic, top-k)
* ``sinks``     table writers: capped files, empty guard, partition replace, SQL append
* ``plans``     the named jobs over a folder of tables
* ``streaming`` the Structured Streaming word-count job, its stateful variants and the
                start-up from job settings
* ``config``    validated job settings; ``session`` the shared output folder
"""

__version__ = "0.1.0"
