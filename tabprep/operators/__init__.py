"""DataFrame -> DataFrame operators.

Operators that learn from data are split in two: a ``fit_*`` step runs one aggregate and
returns a small dictionary of statistics (bounded by the number of columns, never by rows),
and an ``apply_*`` step turns those statistics into literals of a single projection, so the
apply stage stays inside whole-stage code generation without a join.
"""
