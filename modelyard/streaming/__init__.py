"""Structured Streaming jobs. Each can be stopped and restarted without data loss or duplicates.

Every function starts a query and returns it. Without an ``interval``, the query processes all
available data and stops. With one, such as ``"30 seconds"``, it keeps running.
"""
