"""Structured Streaming versions of the incremental jobs.

Each job reads its input table as a file stream, keeps its state in Spark's
state store (checkpointed below ``spark.checkpoint.dir``), and writes every
micro-batch through ``foreachBatch`` into a stored table whose touched
partitions are rewritten.  With ``trigger(availableNow=True)`` a call consumes
everything that has landed and stops; started again with the same output
folder it resumes from its checkpoint.
"""
