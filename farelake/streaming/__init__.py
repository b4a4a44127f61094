"""Streaming jobs that incrementally update output tables.

No job uses a watermark, because fares that arrive weeks late must still be processed. Results do not
depend on arrival order, micro-batch boundaries or restarts.
"""
