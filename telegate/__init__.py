"""telegate: validate, route, measure and audit sensor telemetry with Spark.

Subpackages:

- ``functions``: column expressions for message bodies, times and text;
- ``operators``: the contract, the quality gate, metrics, assertions and the
  other DataFrame-to-DataFrame operators;
- ``sources`` and ``sinks``: declared-schema readers, streams and writers;
- ``streaming``: the continuous gate and live metrics;
- ``plans``: ready-made jobs over a folder of tables.
"""

__version__ = "0.1.0"
