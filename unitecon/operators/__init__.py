"""Table-level operators, grouped by business area.

Operators take DataFrames and a ``Config`` and return a DataFrame at a
stated grain. They never read paths, collect rows or look at the clock.
"""
