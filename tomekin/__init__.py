"""Catalog ETL, text similarity and subject prediction for digital libraries, on Apache Spark.

Package layers, from lowest to highest:

* ``functions``: column expressions;
* ``sources``: readers, writers and storage layout;
* ``operators``: DataFrame transformations;
* ``plans`` and ``streaming``: end-to-end jobs, exposed on the command line by ``cli``.
"""

__version__ = "0.1.0"
