"""Structured Streaming feeds that incrementally update tables as files arrive.

Records can be published months late and must still be processed, so no feed uses a watermark. Results
are independent of arrival order, micro-batch size and the number of restarts.
"""
