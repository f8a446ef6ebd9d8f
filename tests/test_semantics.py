"""Hand-computed cases that pin each report's reading of the rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tests.fixtures import T


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_names_match_across_case_forms_and_unicode_blanks(spark):
    from campus.functions.names import name_in
    names = ["Stra\u00dfe", "STRASSE\u00a0", "strasse \u2003", " Strasse"]
    rows = spark.createDataFrame([(n,) for n in names], "name string")
    assert [r.name for r in rows.filter(name_in(F.col("name"), ["strasse"])).collect()] == names[:3]


def test_components_raise_when_the_round_limit_is_too_low(spark):
    from campus.operators.graph import connected_components
    vertices = spark.range(6)
    edges = spark.range(5).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    with pytest.raises(RuntimeError, match="not settled"):
        connected_components(vertices, edges, max_rounds=1)
    assert {r.component for r in connected_components(vertices, edges).collect()} == {0}
