"""Structured Streaming jobs over the activity log.

The log is read as a stream (``readStream`` on its landing folder or table
file), in arrival order.  Stateless jobs write through Spark's file sink,
whose commit log gives exactly-once output.  Stateful jobs run their state as
tables written once per micro-batch inside ``foreachBatch``: each batch's
output goes to its own ``batch_id=<n>`` folder, written with overwrite, so a
batch replayed after a stop or a lost executor rewrites exactly what it wrote
before, and the checkpoint's offset log replays it with the same rows.
"""
