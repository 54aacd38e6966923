"""quarry: knowledge-graph dumps (N-Triples) to analysis-ready Parquet tables
with PySpark.

Start with `quarry.plans.build` (the restartable build of the people,
locations and events tables), `quarry.queries` (ready-made jobs over a
folder of input tables) or `python -m quarry --help` (the command line).
"""

__version__ = "0.1.0"
