"""jobsight: job-posting analytics on Apache Spark.

The library reads monthly posting files, cleans and classifies the postings
(occupation, SOC code, STEM group, job zone), and reports demand, posting age,
hard-to-fill occupations, hourly pay and credential requirements by state,
city and ZIP code.  A second family of jobs consolidates the monthly summary
files into time series, and a small modelling family fits and evaluates
simple models.

Layout:

* ``jobsight.functions`` - Column expressions (parsing, cleaning, flags, pay).
* ``jobsight.sources``   - table readers with declared schemas, and sinks.
* ``jobsight.operators`` - DataFrame-to-DataFrame jobs that compose with
  ``DataFrame.transform``.
* ``jobsight.plans``     - runnable jobs taking ``(spark, data_dir)``.
* ``jobsight.streaming`` - the monthly job driven by a file stream.
"""

__version__ = "0.1.0"
