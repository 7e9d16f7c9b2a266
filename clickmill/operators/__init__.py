"""DataFrame-to-DataFrame transformations.

Arguments whose names start with ``raw`` are uncleaned event logs; ``events`` holds the rows that passed
the quality rules. Operators that sort or join by a key scan their input more than once, first to detect
hot keys, so pass them a materialized DataFrame (see ``sources.scratch.materialize``).
"""
