"""Runnable reports and jobs over a folder of input tables.

Every public function here takes ``(spark, data_dir)`` and returns a
DataFrame; jobs that store tables write under a new folder inside the
session's shared checkpoint folder and return what they stored.
"""
