"""Ordering of terms and semesters.

Term ids are not in date order, and a semester (Spring, Summer or Fall of
a year) holds several terms. Chronological reports order semesters by
(year, rank) with the ranks below.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rank of each semester within its year.
SEMESTER_RANKS = {"Spring": 1, "Summer": 2, "Fall": 3}


def semester_rank(semester: Column) -> Column:
    expr = F.lit(None).cast("int")
    for name, rank in reversed(list(SEMESTER_RANKS.items())):
        expr = F.when(semester == name, F.lit(rank)).otherwise(expr)
    return expr


def semester_index(year: Column, semester: Column) -> Column:
    """One integer per semester, increasing in time: year * 3 + rank - 1."""
    return year * 3 + semester_rank(semester) - 1


def semester_of_index(index: Column) -> tuple[Column, Column]:
    """Inverse of :func:`semester_index`: (year, semester name)."""
    year = F.floor(index / 3).cast("int")
    rank = (index - year * 3 + 1).cast("int")
    name = F.lit(None).cast("string")
    for sem, r in reversed(list(SEMESTER_RANKS.items())):
        name = F.when(rank == r, F.lit(sem)).otherwise(name)
    return year, name
