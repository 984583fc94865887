"""roadflow: road-traffic telemetry analytics on Apache Spark.

Trajectories become position messages; messages are decoded, stored as a raw
history and folded into per-instant, per-link statistics, in batch or with
Structured Streaming; range questions (least-used links, fastest links,
longest routes) and network, trip and data-quality reports run over them.

Sub-packages:

* ``sources``   - table, topic and file readers and writers;
* ``functions`` - column expressions (payload codec, exact sums, time text);
* ``operators`` - DataFrame-to-DataFrame transforms;
* ``plans``     - named jobs that read tables from a folder and compose operators;
* ``streaming`` - the stream processor, keyed statistics store and replay.
"""

__version__ = "0.1.0"
