"""Structured Streaming jobs that incrementally update tables as packages, trees and records arrive.

The jobs accept arbitrarily late data, so none uses a watermark. Their results do not depend on arrival
order, micro-batch size or restarts.
"""
