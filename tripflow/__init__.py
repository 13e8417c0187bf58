"""tripflow: trip-record and ride-stream analytics as composable Spark DataFrame jobs.

Packages:

- ``sources``: readers and writers (files, catalog tables, lakes, databases, topics, Avro).
- ``functions``: ``Column`` builders for times, labels, codes and message formats.
- ``operators``: relational building blocks (filters, joins, aggregates, dedupe,
  sequence operators, data-quality checks, user functions).
- ``plans``: the jobs themselves (warehouse models, reports, ingestion, layout, tip model).
- ``streaming``: Structured Streaming transforms, sinks and state access.
"""

__version__ = "0.1.0"
