"""Streaming jobs that update tables as new input files arrive.

Late rows must never be dropped, so watermarks cannot be used to evict state. These jobs therefore keep
their state in the Parquet tables they maintain rather than in the executors' state stores, where it would
grow without bound. This also lets each micro-batch pre-aggregate rows before a shuffle and split hot keys.
"""
