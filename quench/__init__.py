"""quench: materials test records to model-ready tables and scored property models, on Spark.

The library enriches tensile test measurements from keyed lookups, reshapes them into one
dataset per mechanical property, prepares the modelling sheet into numeric features and
targets, trains small dense regression networks with k-fold cross-validation over
distributed data, and reports the scores. Every step is a DataFrame -> DataFrame function;
the steel laboratory's column names live in :mod:`quench.schema` as a preset.
"""

__all__ = ["schema"]
