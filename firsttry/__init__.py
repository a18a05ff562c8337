"""Audit, profile and model the step logs of a tutoring system on Spark.

A step log has one row per student and problem step. The label ``cfa`` (correct first attempt)
indicates whether the student's first attempt was correct. See the README for the available jobs.
"""

__version__ = "0.2.0"
