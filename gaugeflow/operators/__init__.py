"""DataFrame transformations.

Unless documented otherwise, they expect readings filtered by ``parsing.filter_complete_readings``.
An operator with a ``scan`` argument runs in batch mode by default, and on a stream when passed
``MicroBatch.scan``.
"""
