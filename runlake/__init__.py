"""runlake: Spark DataFrame operators for the results of large parameter sweeps.

A sweep runs a 1-D heat-diffusion solver over a grid of parameters and leaves one folder per
run: ``metadata.json``, ``metrics.json`` and ``timeseries.csv``.  runlake reads those
artifacts as tables, rebuilds and validates metrics, loads a run catalog, and ranks,
compares, calibrates and reports on runs.  Every operator is a ``DataFrame -> DataFrame``
function on the public PySpark API; I/O lives in ``sources``, ``sinks`` and ``catalog``.
"""

__version__ = "0.1.0"
