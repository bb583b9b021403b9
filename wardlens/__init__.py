"""wardlens: room-presence analytics on Spark DataFrames.

The library turns raw badge presence segments (a person or a role badge seen
in a bed or room for some seconds) into current facts, stitched visits, hourly
and per-visit reports, overlap analyses, data-quality checks and streaming
maintenance jobs.  Every operator is a function from DataFrames to a
DataFrame, so Catalyst plans the whole job and the work runs on executors.

Subpackages:

* ``sources``   -- table schemas, the warehouse bundle, readers and writers.
* ``functions`` -- column expressions (validity, key arithmetic, labels).
* ``operators`` -- reusable dataflow operators (dimensions, stitching, overlaps).
* ``plans``     -- reports and analytics built from the operators.
* ``streaming`` -- Structured Streaming jobs that keep results current.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
