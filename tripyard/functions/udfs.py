"""Python versions of column rules, registered as Arrow-batched UDFs.

These are the slow path, kept for callers who register the rule by name in Spark SQL
and as an independent statement of the rule.  Jobs use the built-in expressions in
:mod:`tripyard.functions.columns`, which stay inside generated code.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Python workers need this module's task code; ship it with the task (by value) so
# executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def base_id_rule(base_num: str | None) -> str | None:
    """``B02884`` -> ``s/b44``: drop the first character, read the digits as n, prefix
    ``s/`` (n % 7 == 0), ``a/`` (n % 3 == 0) or ``e/``, then n as 3+ lower-case hex
    digits.  Null or malformed input gives null."""
    if base_num is None or len(base_num) < 2:
        return None
    digits = base_num[1:]
    if not (digits.isascii() and digits.isdigit()):
        return None
    n = int(digits)
    prefix = "s/" if n % 7 == 0 else "a/" if n % 3 == 0 else "e/"
    return f"{prefix}{n:03x}"


base_id_udf = F.udf(base_id_rule, StringType(), useArrow=True)


def register(spark: SparkSession) -> None:
    """Make the UDFs callable from Spark SQL (``base_id(dispatching_base_num)``)."""
    spark.udf.register("base_id", base_id_udf)
