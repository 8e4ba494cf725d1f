"""opsflow: cloud-operations analytics on Spark DataFrames.

Modules by layer:

* ``sources``   - readers for the exported tables, billing CSV reports and object trees.
* ``functions`` - reusable column expressions (decimal parsing, globs, JSON quoting, settings).
* ``operators`` - DataFrame -> DataFrame operators, one module per data family.
* ``plans``     - whole jobs and named queries that read tables, run operators and write sinks.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
