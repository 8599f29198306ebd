"""Column functions built from Spark's own expressions, so they stay in generated code."""

from tripyard.functions.columns import *
