"""Academic-records analytics on Spark.

The library turns a registrar's enrollment record log and its reference
tables (students, courses, offerings, terms, grades, class bands, ...) into
transcripts, headcounts, pass rates, GPA distributions, probation and
graduation reports, data-quality checks and streaming dashboards.

Every report is a lazy DataFrame plan: it reads the tables it needs, joins,
groups and windows them with Spark's built-in operators, and returns a
DataFrame that the caller writes or collects.
"""

from campus.sources.tables import Tables

__all__ = ["Tables"]
