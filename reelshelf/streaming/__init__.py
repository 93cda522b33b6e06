"""Streaming jobs that update tables while the crawl runs.

Responses can arrive arbitrarily late, so these jobs use no watermarks and never drop late data.
Results do not depend on how the input is split into micro-batches.
"""
