"""jobtide: Spark jobs that turn collected job postings into clean tables and demand reports.

The package is organised by role:

* ``jobtide.sources``   -- reading and writing the posting tables and their exchange formats
* ``jobtide.functions`` -- column expressions (cleaning, tokenising, geo parsing, period keys)
* ``jobtide.operators`` -- DataFrame -> DataFrame building blocks (dedup, tagging, geo, reports)
* ``jobtide.plans``     -- end-to-end jobs and the named queries built from the operators
* ``jobtide.streaming`` -- the incremental (Structured Streaming) variants of the jobs
"""

__version__ = "0.1.0"
