"""Tests for the overhead of detecting unparseable values and malformed CSV rows during a load."""

import re

import pytest
from stumpline.plans.loading.feeds import DELIVERIES
from stumpline.sources.csv_files import extract_parse_errors, read_csv
from tests.support import configured, values, write_text

# The JVM does not JIT-compile methods larger than this.
JIT_METHOD_LIMIT_BYTES = 8000


def max_codegen_method_size(df):
    """Return the size in bytes of the largest method Spark generates for the DataFrame."""
    spark = df.sparkSession
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        query_execution = df.select("*")._jdf.queryExecution()
        codegen_output = spark._jvm.PythonSQLUtils.explainString(
            query_execution, "codegen"
        )
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output)))


def test_parse_error_codegen_stays_below_jit_limit(spark, tmp_path):
    csv_path = write_text(tmp_path / "balls.csv", ",".join(DELIVERIES.schema.names))
    errors_df = extract_parse_errors(
        read_csv(spark, csv_path, schema=DELIVERIES.schema, keep_flaws=True)
    )
    assert max_codegen_method_size(errors_df) < JIT_METHOD_LIMIT_BYTES
    assert errors_df.isEmpty()
