"""A PySpark data mart for published immigration-detention records.

Dependencies between layers run from left to right only:
``streaming`` -> ``plans`` -> ``sources`` and ``operators`` -> ``functions``.
"""

__version__ = "0.1.0"
