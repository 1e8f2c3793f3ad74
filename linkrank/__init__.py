"""Link ranking of web-crawl metadata on Spark.

The package turns crawl records (a URL and the JSON metadata document of one
fetch) into a link graph and scores every crawled page by iterative damped
link ranking. Each step is a DataFrame-to-DataFrame function so jobs can be
composed, inspected with ``explain`` and run on any cluster:

* ``sources``   -- table, shard and rank-state readers and text sinks
* ``functions`` -- column expressions shared by the operators
* ``operators`` -- record classification, link graph and ranking operators
* ``plans``     -- whole jobs that read tables and write their outputs
* ``streaming`` -- incremental ingest of arriving shard files
"""

DAMPING = 0.85
ITERATIONS = 5
INITIAL_RANK = 1.0
