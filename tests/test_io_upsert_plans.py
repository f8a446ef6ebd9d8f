"""CSV round trips, batch merges and the shape of the physical plans."""

import os
import tempfile

import pytest
from campus.plans import reports
from campus.sources.tables import Tables
from tests.fixtures import T, enr


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def _batched_log():
    log = []
    for i in range(60):
        log.append(enr(1 + i % 4, 10 + i % 5, 1 + i % 4, 1 + (i * 7) % 9, at=T(2020, 1 + i % 12, 1 + i % 28)))
    log += log[:5]                          # reloaded repeats
    log.append((9, 102, 1, 3, T(2020, 3, 3), "web"))   # unknown student
    return log


def test_report_plan_collapses_versions_before_the_shuffle(spark, data_root):
    tb = Tables(spark, os.path.join(data_root, "sf0.01"))
    df = reports.course_pass_fail(spark, tb)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    lines = plan.splitlines()
    partial = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line]
    pair_exchange = [i for i, line in enumerate(lines)
                     if "Exchange hashpartitioning(student_id" in line and "offering_id" in line]
    assert len(partial) == 1 and len(pair_exchange) == 1
    assert partial[0] > pair_exchange[0]      # printed below it: runs before the shuffle


def test_room_directory(spark):
    from campus.plans.quality import room_directory
    rooms = spark.createDataFrame([(1, 1, "106A"), (2, 9, "12")], "room_id int, building_id int, room string")
    buildings = spark.createDataFrame([(1, "Science Hall")], "building_id int, building string")
    tb = Tables.from_frames(spark, {"rooms": rooms, "buildings": buildings})
    got = sorted(map(tuple, room_directory(spark, tb).collect()))
    assert got == [(1, "106A", 1, "Science Hall"), (2, "12", 9, None)]
