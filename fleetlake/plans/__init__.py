"""Queries over a lake root: each takes (spark, root) and returns a DataFrame.

``root`` is the folder holding the lake's tables (``event_lines``,
``landed_files``, ``stored_periods``, ``load_runs``). The functions read
those tables and compose the operators of :mod:`fleetlake.operators`.
"""
