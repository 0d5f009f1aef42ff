"""Analysis of many monthly time series in parallel.

A series DataFrame has key columns, ``month_start`` and ``points``. Each series has at most one row per calendar
month, so window partitions and per-key fits stay small regardless of the size of the fact table.
"""
