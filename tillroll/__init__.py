"""Spark jobs that clean, check and summarise retail sales and keep a dated history of summaries.

Subpackages:

- ``functions``: column expressions (rounding, casts, unit price, row keys).
- ``sources``: table readers, writers, atomic table versions and the sales generator.
- ``operators``: DataFrame-to-DataFrame steps (cleaning, summaries, checks, history, sketches).
- ``plans``: whole jobs that read a folder of tables and return a result.
- ``streaming``: Structured Streaming versions of the staging jobs.
"""

__version__ = "0.1.0"
