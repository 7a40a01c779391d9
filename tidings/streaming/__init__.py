"""Structured Streaming jobs over arriving requests and CSV deliveries.

Every job reads its source as a file stream, keeps its progress in a checkpoint folder and
writes each micro-batch with `foreachBatch` to a folder named by the batch id, replacing it on
retry, so a restarted or retried batch never duplicates output. Logged repeats of a request
are dropped with a watermark on the event time, which bounds the de-duplication state."""
