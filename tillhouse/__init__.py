"""Tillhouse: a retail sales warehouse on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources``
readers and table storage, ``models`` machine learning models, ``plans`` batch jobs and
``streaming`` streaming jobs. ``queries`` runs any of them on a directory of raw tables.
"""

__version__ = "0.1.0"
