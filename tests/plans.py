"""Helpers for inspecting the input columns of physical plan nodes."""

import re
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter


def get_formatted_plan(df):
    execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")


def get_node_input_columns(node, plan):
    """Return the set of input column names for each plan node of the given type."""
    inputs = re.findall(rf"\(\d+\) {node}\nInput \[\d+\]: (.*)", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


@contextmanager
def moved_by_writes(node):
    """Capture the input columns of the given node type for all Parquet writes in the context."""
    input_columns = set()
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        input_columns.update(
            *get_node_input_columns(node, get_formatted_plan(writer._df))
        )
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield input_columns
