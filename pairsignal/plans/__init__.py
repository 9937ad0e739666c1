"""Named queries over a directory of tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The queries compose jobs and operators for exploring a dataset. Any data a job persists is written to the
shared scratch directory; call the job directly to choose the output location.
"""
