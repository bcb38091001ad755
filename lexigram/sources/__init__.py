"""Readers and writers: shard manifest and line tables, SequenceFiles, text
layouts of count, record and ranked-model tables, stored intermediate tables."""
