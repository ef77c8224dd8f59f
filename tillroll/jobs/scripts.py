"""Run ad hoc SQL scripts against a stored table."""

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame

from tillroll.config import ORDERS_TABLE
from tillroll.functions.dates import register_strftime

# Semicolons inside comments and quoted text do not terminate a statement.
_COMMENT = r"--[^\n]*|/\*.*?\*/"
_QUOTED = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""


def run_script(
    orders: DataFrame, script: str, *, view: str = ORDERS_TABLE
) -> Iterator[DataFrame]:
    """Register ``orders`` as the temp view ``view`` and yield the result of each statement in a Spark SQL script."""
    spark = orders.sparkSession
    orders.createOrReplaceTempView(view)
    register_strftime(spark)
    for statement in re.findall(f"(?:{_COMMENT}|{_QUOTED}|[^;])+", script, re.DOTALL):
        if re.sub(_COMMENT, "", statement, flags=re.DOTALL).strip():
            yield spark.sql(statement)
