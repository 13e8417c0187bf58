"""Readers and writers: files, catalog tables, lakes, databases, topics and Avro."""
