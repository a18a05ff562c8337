"""Tables updated incrementally by Structured Streaming as steps, deliveries and files arrive.

A table's final content is independent of arrival order, batch boundaries and restarts. Deliveries
can arrive months late and must still be processed, so none of these jobs use a watermark.
"""
