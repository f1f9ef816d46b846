"""sensorlens: PySpark jobs and dashboard queries for an air-quality sensor network.

Subpackages: ``sources`` (topic decoding, history, polls, tables and files), ``functions``
(column expressions), ``operators`` (DataFrame operators), ``streaming`` (Structured Streaming
jobs) and ``plans`` (named queries over a data folder).
"""

__version__ = "0.1.0"
