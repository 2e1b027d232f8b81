"""Quality control of marine sampling logsheets on Spark: filter, validate, report and repair.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources``
readers and writers, ``plans`` batch jobs and ``streaming`` incremental jobs.
"""

__version__ = "0.1.0"
