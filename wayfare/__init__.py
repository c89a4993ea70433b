"""wayfare: passenger travel analytics on Spark.

The package turns delivered road-passenger ticket files into clean trips and
builds reports, a co-travel network with its connected components, and
k-means passenger segments. Every operator is a function from DataFrames to a
DataFrame, so steps chain with ``DataFrame.transform`` and Catalyst plans the
whole job.

Subpackages:

* ``sources``   - readers with declared schemas and the CSV / table writers.
* ``functions`` - column expressions: calendar repair, hours, name checks.
* ``operators`` - the cleaning, reporting, graph and segmentation operators.
* ``plans``     - named jobs of ``(spark, data_dir)`` that read the input
                  tables and return a result DataFrame.
* ``streaming`` - incremental maintenance of trips and aggregates as files
                  arrive.
"""

__version__ = "0.1.0"
