"""Reusable DataFrame operators.  Each takes DataFrames and returns a lazy DataFrame."""

from millrace.operators.cells import cells_to_map, latest_cells
from millrace.operators.intervals import interval_peaks, second_series, split_by_day
from millrace.operators.lineage import lineage_closure
from millrace.operators.latest import earliest_per_key, latest_per_key, top_k_per_key
from millrace.operators.periods import consecutive_runs
from millrace.operators.sessions import sessionize
from millrace.operators.shares import with_scalar
from millrace.operators.tags import tag_list, tag_pivot

__all__ = [
    "cells_to_map", "consecutive_runs", "earliest_per_key", "interval_peaks",
    "latest_cells", "latest_per_key", "second_series", "sessionize", "split_by_day", "tag_list", "tag_pivot",
    "top_k_per_key", "with_scalar", "lineage_closure",
]
