import campus.session
from campus.operators.ingest import current_enrollments
from campus.sources.tables import Tables

PARTITIONS = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.minPartitionNum",
              "spark.sql.files.minPartitionNum")


def test_a_long_log_gets_more_partitions(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    for key in PARTITIONS:
        session.conf.set(key, 2)
    session.range(1000).selectExpr(
        "id AS student_id", "id AS offering_id", "1 AS grade_id", "3L AS credits",
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS recorded_at", "'web' AS source").write.parquet(f"{tmp_path}/enrollments.parquet")
    session.range(1000).selectExpr("id AS student_id").write.parquet(f"{tmp_path}/students.parquet")
    session.range(1000).selectExpr("id AS offering_id").write.parquet(f"{tmp_path}/offerings.parquet")
    session.range(3).selectExpr("id AS grade_id").write.parquet(f"{tmp_path}/grades.parquet")
    monkeypatch.setattr(campus.session, "ROWS_PER_PARTITION", 50)
    assert current_enrollments(Tables(session, str(tmp_path))).count() == 1000
    assert [session.conf.get(key) for key in PARTITIONS] == ["20"] * 3


def test_higher_numbers_of_partitions_stay(spark):
    session = spark.newSession()
    session.conf.set(PARTITIONS[0], 500)
    campus.session.cut_shuffles_for(session, 100 * campus.session.ROWS_PER_PARTITION)
    assert [session.conf.get(key) for key in PARTITIONS] == ["500", "100", "100"]


def test_a_long_log_splits_the_partitions_of_popular_keys(spark):
    threshold, size = campus.session.SKEWED_PARTITION
    session = spark.newSession()
    session.conf.set(size, "48m")
    campus.session.cut_shuffles_for(session, 100)
    assert threshold not in session.conf.getAll
    campus.session.cut_shuffles_for(session, 100 * campus.session.ROWS_PER_PARTITION)
    assert (session.conf.get(threshold), session.conf.get(size)) == ("16m", "48m")


def test_a_long_log_is_not_joined_by_broadcasting_many_ids(spark, tmp_path, capsys):
    session = spark.newSession()
    session.range(200_000).write.parquet(f"{tmp_path}/students.parquet")
    size = sum(f.stat().st_size for f in (tmp_path / "students.parquet").iterdir())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 2 * size)

    def is_broadcast():
        students = session.read.parquet(f"{tmp_path}/students.parquet")
        session.range(10_000_000).join(students, "id").explain()
        return "BroadcastHashJoin" in capsys.readouterr().out

    assert is_broadcast()
    campus.session.cut_shuffles_for(session, 100 * campus.session.ROWS_PER_PARTITION)
    assert not is_broadcast()
