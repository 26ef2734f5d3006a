"""Structured Streaming over the staging area.

New staged objects arrive as listing files (rows shaped like
``landing_files``) in a folder; each micro-batch classifies and loads its
objects with the batch operators inside ``foreachBatch`` and writes its output
under an ``epoch=<id>`` partition, so a micro-batch replayed after a failure
overwrites exactly its own output.
"""
