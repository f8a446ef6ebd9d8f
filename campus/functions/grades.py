"""Grade rules of the registrar.

The grade scale is data (the ``grades`` table: A 4, B+ 3.5, B 3, C+ 2.5,
C 2, D+ 1.5, D 1, F 0, and In Progress with no points); these constants
name the rules built on it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grade code of a registration not yet graded ("In Progress").
IN_PROGRESS_GRADE_ID = 9
# Grade codes of posted grades, A to F.
POSTED_GRADE_IDS = (1, 2, 3, 4, 5, 6, 7, 8)
# Grade codes that earn credit, A to D (F earns none).
EARNING_GRADE_IDS = (1, 2, 3, 4, 5, 6, 7)
# Grade texts of a pass with C or better.
PASSING_GRADES = ("A", "B+", "B", "C+", "C")
# Quality points at and above which a course is passed (C).
PASS_POINTS = 2.0
# Term GPA below which a student is on probation.
PROBATION_THRESHOLD = 2.0
# Credits required to graduate.
GRADUATION_CREDITS = 120


def is_graded(grade_id: Column) -> Column:
    """True for a posted grade A to F; null-safe (null grade gives false)."""
    return F.coalesce(grade_id.isin(*POSTED_GRADE_IDS), F.lit(False))


def is_earning(grade_id: Column) -> Column:
    return F.coalesce(grade_id.isin(*EARNING_GRADE_IDS), F.lit(False))


def is_in_progress(grade_id: Column) -> Column:
    return F.coalesce(grade_id == IN_PROGRESS_GRADE_ID, F.lit(False))


def is_pass(points: Column) -> Column:
    return F.coalesce(points >= PASS_POINTS, F.lit(False))
