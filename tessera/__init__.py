"""tessera: data preparation and exploration jobs on Spark SQL and Spark ML.

The package turns raw exports (delimited text, XML papers, image files,
log lines) into typed tables, profiles and cleans them, finds outliers and
builds image feature vectors reduced by principal components.  Every job is
a composition of DataFrame operations, so Catalyst plans it and the cluster
runs it; Python code inside tasks is limited to parsing XML documents and
PNG files, which no built-in expression can do.

Layout:

* ``sources``   readers for directories of files and for stored tables
* ``functions`` column expressions (text, dates, numbers, hashing) and the
  two Arrow-batched decoders (XML, PNG)
* ``operators`` reusable DataFrame-to-DataFrame steps: statistics, exact
  and approximate quantiles, outliers, gap filling, ordering, PCA
* ``plans``     the named jobs over the retail, geyser, survey, paper, face,
  basket and web-log tables
* ``streaming`` incremental versions of the counting jobs
"""

__version__ = "0.1.0"
