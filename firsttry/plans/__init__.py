"""Batch jobs. Each reads input paths, then writes and returns a new version of an output folder.

A log may be a Parquet table or raw tab-separated files. Inputs are never modified.
"""
