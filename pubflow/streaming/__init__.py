"""Incremental jobs on Structured Streaming.

Each job reads new files of a table as a file stream and keeps all it knows in
one folder: Spark's checkpoint, which records the files that each batch covered,
and what the job stores of them. As both live and go together, a job that is
stopped at any point goes on where it was, and one that starts over reads every
file again. Results can be read once the first batch is complete; before that,
Spark reports that nothing is stored.
"""
