import csv
import io
import zipfile
import zlib
from datetime import date

import pytest
from hypothesis import given
from pyspark.sql.functions import col, concat, lit, when
from penstock.functions.times import SECOND, timestamp_ntz_literal
from penstock.schemas import CONSUMPTION
from penstock.sinks.layouts import network_layout, ref_date_layout
from tests.worked_example import make_timestamp

MANY_TASKS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
}


@pytest.fixture
def series(spark):
    """Return a skewed series in which 90% of the rows belong to one archive."""
    row_id = col("id")
    return spark.range(5000).select(
        when(row_id % 10 == 0, "ESGOTO").otherwise("AGUA").alias("network"),
        concat(lit("SEN_"), row_id % 13).alias("name"),
        (
            timestamp_ntz_literal(make_timestamp("00:00"))
            + lit(SECOND) * (row_id * 7919 % 5000)
        ).alias("timestamp"),
        (row_id / 3).alias("value"),
    )


@pytest.fixture
def layout(spark):
    return network_layout(lit("1"))


def test_rejects_path_traversal_in_prefix(spark):
    with pytest.raises(ValueError, match="prefix"):
        ref_date_layout("../elsewhere")
