"""edgeprof: inference-performance analytics on Spark.

The package turns fleets of measured inference runs, model graphs, device
telemetry and placement requests into tables, and answers five questions
over whole tables: what is in a model, where can it be cut, how long will it
run on a device, which device is fastest right now, and how often that choice
was right.

Layout:

* ``functions``  -- column expressions (parsing, encoding, naming, pixels)
* ``sources``    -- readers and writers of tables and files
* ``operators``  -- DataFrame-to-DataFrame building blocks
* ``plans``      -- whole jobs over a folder of tables, one per question
* ``streaming``  -- Structured Streaming versions of the live jobs
"""

__version__ = "0.1.0"
