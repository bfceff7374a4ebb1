"""tabprep: tabular data preparation and modelling as Spark DataFrame jobs.

Sub-packages:

* ``sources``   -- readers and writers: files, stored tables, text lines, stored web pages.
* ``functions`` -- column expressions (parsing, rounding, hashing-based randomness).
* ``operators`` -- DataFrame -> DataFrame operators: cleaning, statistics, joins, sampling,
                   features, models and evaluation.
* ``plans``     -- end-to-end jobs over named tables, one function per job.
* ``streaming`` -- file-stream jobs that resume from a checkpoint.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
