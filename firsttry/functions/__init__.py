"""Column expressions that use only Spark built-in functions and run in the JVM.

The helpers take column names and build SQL strings, so each expression costs one JVM call instead
of several per operator. Across the log's 19 columns, that overhead would add up to seconds.
"""
