"""Small hand-built registrar tables for semantic tests.

Every name, id and date here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

D = dt.date
T = dt.datetime

GRADES = [(1, "A", 4.0), (2, "B+", 3.5), (3, "B", 3.0), (4, "C+", 2.5), (5, "C", 2.0),
          (6, "D+", 1.5), (7, "D", 1.0), (8, "F", 0.0), (9, "In Progress", None)]
BANDS = [(1, "Freshman", 0, 29), (2, "Sophomore", 30, 59), (3, "Junior", 60, 89),
         (4, "Senior", 90, 500)]
# Term ids out of date order, as in the registrar's calendar.
TERMS = [(1, "Fall", 2020, "10 - Full Term", D(2020, 9, 1), D(2020, 12, 31)),
         (2, "Spring", 2020, "10 - Full Term", D(2020, 1, 1), D(2020, 4, 30)),
         (3, "Spring", 2020, "1B - Second Half Term", D(2020, 3, 1), D(2020, 4, 30)),
         (4, "Spring", 2021, "10 - Full Term", D(2021, 1, 1), D(2021, 4, 30))]
DEPARTMENTS = [(1, "MCS", "Mathematics & Computing Sciences"), (2, "HUM", "Humanities & Social Sciences")]
PROGRAMS = [(1, 1, "Computer Science"), (2, 1, "Data Science "), (3, 2, "History")]
SUBJECTS = [(1, 1, "CMP", "Computing"), (2, None, "UNI", "Seminar")]
LEVELS = [(1, "Undergraduate"), (2, "Graduate"), (3, "Non-degree")]
EMPLOYEES = [(500, "Ada", "Byron")]


def student(i, program=1, first="Sam", last="Walker", middle=None, level=1):
    return (i, first, last, middle, f"X{i:08d}", program, level)


def enr(student_id, course, term, grade, credits=3, at=None, source="registrar"):
    """One enrollment record of ``student_id`` in the default offering."""
    at = at or T(2020, 6, 1)
    return (student_id, course * 10 + term, grade, credits, at, source)


def count_reads(df):
    """The same rows, and a counter of how often one was read."""
    reads = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), reads
