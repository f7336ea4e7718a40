"""Structured Streaming jobs: the extractor, the processor, the warehouse sync and the live views.

Late records are processed, and results are independent of micro-batch boundaries and restarts. The one exception is
the position timeline, which trades late reports for bounded state.
"""
