"""sylvan: Spark-native clustering, classification and evaluation of measurement tables.

Subpackages:

* ``sylvan.functions`` - column expressions (seeded row keys, name cleaning, grid cells).
* ``sylvan.sources`` - readers with declared schemas and table writers.
* ``sylvan.operators`` - reusable DataFrame operators (scaling, splits, distances,
  k-means, mixtures, hierarchies, trees, SVMs, evaluation reports).
* ``sylvan.plans`` - the analysis jobs for forest plots, species sightings, climate
  layers, expression matrices and voice recordings.
* ``sylvan.streaming`` - incremental versions of the sighting totals.
"""

__version__ = "0.1.0"
