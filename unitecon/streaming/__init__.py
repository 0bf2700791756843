"""Incremental jobs on Structured Streaming.

Each job reads a source folder as a file stream, transforms every
micro-batch with the same operators as the batch jobs, and appends the
batch's result to a table tagged with its batch id and a per-attempt id.
Progress lives in the stream's checkpoint, so a restarted job resumes at
the first unfinished batch. If a batch is replayed after a stop, readers
keep exactly one attempt per batch id, so nothing is counted twice and
nothing is deleted.
"""
