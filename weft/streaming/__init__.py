"""Incremental jobs on Structured Streaming.

Each job reads its input as a file stream.  Where a new row must undo an
older one, stored tables keep the earlier values, and only the changes flow on.
Every micro-batch updates stored tables in place
(``weft.sources.keyed.KeyedTable``) and rewrites only the parts it touches; a
batch replayed after a restart finds them written and changes nothing.  Rows are
merged by order-independent rules (sums, smallest, greatest, latest batch), so
the end state does not depend on arrival order or batch sizes.
"""
