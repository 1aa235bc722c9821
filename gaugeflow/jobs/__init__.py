"""Runnable jobs that connect operators to sources and sinks.

A streaming job takes ``source``, ``output`` and ``checkpoint`` locations and returns a
``StreamJob``. After a stop or failure at any point, it resumes without losing or duplicating
output. Order-dependent jobs sort each micro-batch and only require rows to be ordered across
batches: by ``seq``, or by ``arrived_at`` where documented.
"""
