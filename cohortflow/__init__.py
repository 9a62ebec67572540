"""cohortflow: hospital records to mortality models, as Spark DataFrame jobs.

The package turns raw hospital tables (patients, stays, chart events,
diagnoses, procedures, lab results and drug orders) into a study cohort,
cleaned and normalized measurements, one feature vector per patient, and
trained and evaluated mortality models.

Layout:

- ``functions``: column expressions (number parsing, bands, codes, hashes).
- ``sources``: declared table schemas and loaders; CSV, LIBSVM, text and
  snapshot readers and writers.
- ``operators``: DataFrame-in, DataFrame-out steps (cohort, measurements,
  stays, features, models, evaluation, profiling, global ordering).
- ``plans``: complete jobs over a folder of raw tables.
- ``streaming``: Structured Streaming jobs that keep results current.
"""

__version__ = "0.1.0"
