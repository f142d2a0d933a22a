"""Tables maintained incrementally by Structured Streaming.

No job sets a watermark, so late data is never dropped. Results match the equivalent batch job
regardless of micro-batch size, arrival order or restarts.
"""
