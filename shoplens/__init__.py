"""shoplens: Spark jobs for online-shop event analytics and labelled feature tables.

The package is organised by layer:

* ``sources``   - reading raw CSV lines, validating loads, writing and swapping tables.
* ``functions`` - column expressions and distributed statistics shared by the operators.
* ``operators`` - DataFrame -> DataFrame building blocks (warehouse, reports, segments,
  features, classifiers, evaluation).
* ``plans``     - end-to-end jobs that read the stored tables and chain operators.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
