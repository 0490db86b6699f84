"""Readers and writers: text, compressed text, ORC, SequenceFile, files, JDBC."""
