"""Catalog functions: register with a comment, call by qualified name, drop."""

import pytest
from pyspark.sql import functions as F

from lakeprep.functions.catalog import (
    call_function,
    drop_function,
    function_exists,
    register_count_words,
)


def test_register_call_and_drop(spark):
    name = "fn_test.count_words"
    register_count_words(spark, name)
    register_count_words(spark, name)
    desc = " ".join(r[0] for r in spark.sql(f"DESCRIBE FUNCTION EXTENDED {name}").collect())
    assert "white-space-separated words" in desc
    df = spark.createDataFrame([("Spark turns raw text into seven words",), ("",), (None,)], "text STRING")
    calls = df.select(call_function(name, text="text").alias("n"))
    assert [r.n for r in calls.collect()] == [7, 0, None]
    drop_function(spark, name)
    drop_function(spark, name)
    assert not function_exists(spark, name)
    with pytest.raises(Exception):
        df.select(F.expr(f"{name}(text => text)")).collect()
