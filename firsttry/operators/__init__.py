"""Generic ``DataFrame -> DataFrame`` operators, independent of the tutoring domain.

Each operator returns exact results and keeps its tasks small, even under heavy key skew.
"""
