"""Structured Streaming transforms, sinks and state access for ride topics.

Transforms accept batch DataFrames as well, so a batch run over the same messages can
check the streaming run.
"""
