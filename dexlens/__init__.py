"""dexlens: digital-experience indicators for workplace IT telemetry on Apache Spark.

Four raw feeds (users, devices, applications, survey answers) arrive as monthly
file exports or as JSON messages on a bus.  dexlens cleans them with one spec
per feed and turns them into daily indicators, risk lists and data-quality
reports.  Every indicator is a plain DataFrame transformation, so the same code
serves batch jobs and Structured Streaming queries.

Layout:

* ``dexlens.feeds``      - declarative spec of each feed (columns, types, keys)
* ``dexlens.functions``  - Column-level building blocks (lenient casts, periods, risk rules)
* ``dexlens.sources``    - readers and writers (exports, bus messages, CSV, keyed result tables)
* ``dexlens.operators``  - the indicators themselves, DataFrame in, DataFrame out
* ``dexlens.plans``      - runnable jobs taking ``(spark, base_dir)``, and the monthly refresh
* ``dexlens.streaming``  - streaming jobs over the message bus
"""

__version__ = "0.1.0"
