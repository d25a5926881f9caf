"""The analyses: each is a pure function from typed DataFrames to a result DataFrame.

Plans never collect rows to the driver; Catalyst plans every one of them, and the only
actions inside a plan are size measurements (``broadcast_if_small``) and the checkpoint used for
line numbering in reports.
"""
