"""reelmart: Spark jobs for a movie-rating site and an electronics shop.

The package turns raw movie lines, rating rows, tag documents, a product dump,
keyed product tables and lookup logs into typed tables, indexes and reports.
Every job is a DataFrame plan built from Spark's own expressions, so Catalyst
pushes filters and prunes columns, and the work scales with the cluster.

Layout:

* ``sources``   readers and writers: delimited lines, documents, the product
                dump, type-tagged items, key/value text.
* ``functions`` column expressions shared by many jobs.
* ``operators`` reusable DataFrame operators: counting, ranking, keyed-table
                upserts and lookups, sketches, graph iterations.
* ``plans``     the end-to-end jobs, each as ``job(spark, data_dir)``.
* ``streaming`` Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
