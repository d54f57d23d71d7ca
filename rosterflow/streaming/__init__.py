"""Structured Streaming jobs over a landing folder.

The file source tracks files by path: each path is read once, at its first delivery;
later edits in place are not re-read. Every micro-batch goes through ``foreachBatch`` and
writes its outputs to folders keyed by the batch id, so a retried batch replaces its own
output and the checkpoint lets a restart resume with unseen files only.
"""
