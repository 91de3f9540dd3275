"""tillroll: retail transaction cleaning, profiling, loyalty scoring and
warehouse building as Spark DataFrame jobs.

Sub-packages:

* ``functions``  column expressions (null tokens, dates, times, numbers, text)
* ``sources``    readers for the landed tables and CSV exports, and the sinks
* ``operators``  table-in, table-out transformations (cleaning, validation,
                 profiling, loyalty, warehouse, global ordering)
* ``plans``      named queries ``f(spark, data_dir) -> DataFrame`` and the
                 end-to-end jobs that write their results
* ``streaming``  restartable Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
