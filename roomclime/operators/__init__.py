"""Transformations that take DataFrames and return a DataFrame.

An argument named ``readings`` holds valid readings, as returned by
:mod:`roomclime.operators.cleaning`: ``room``, ``ts`` (``timestamp_ntz``) and the five measures.
Other arguments are named after the report table they expect, so a page's views can be computed
from published tables as well as from readings. Results are not sorted.
"""
