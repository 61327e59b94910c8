"""orrery: market-data, text-sequence, embedding and model-confidence jobs on Spark.

Every operator is a DataFrame -> DataFrame function (or a Column expression)
built on the public DataFrame, SQL and MLlib APIs, so Catalyst plans the work
and the same code runs on a laptop or a large cluster.

Sub-packages:

* ``sources``   - declared table schemas, landed-file readers and writers, and
                  parsers for raw provider payloads and pages.
* ``functions`` - reusable Column expressions (time, text, hashing, titles).
* ``operators`` - relational building blocks: bar cleaning and adjustment,
                  tick aggregation, text tokenising and windows, sampling,
                  nearest neighbours, posterior summaries.
* ``models``    - fit/transform pieces: trees, linear models, n-gram models,
                  neighbour affinities and the embedding layout.
* ``plans``     - end-to-end jobs that read tables from a data folder and
                  return one result DataFrame each.
* ``streaming`` - Structured Streaming jobs over the trade feed and payloads.
"""

__version__ = "0.1.0"
