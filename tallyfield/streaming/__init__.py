"""Structured Streaming jobs that incrementally update stored totals and alerts as files arrive.

Late data is never dropped: a job either keeps all its state, or bounds it with a watermark and handles late rows
separately. Each call processes the files added since its last checkpoint and then stops, so it can be scheduled at any
frequency.
"""
