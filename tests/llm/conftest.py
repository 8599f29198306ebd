import pytest
from pyspark.sql import functions as F

from tripyard.llm.words import prepare

# Made-up rows: nulls, blanks, ties, a repeated row, a repeated id and a long text.
ODD = [(1, None), (2, ""), (3, " \t\n "), (4, "one"), (4, "one"), (4, "two words"), (None, "no id here"), (5, "ü ß é 漢字 \U0001f600 \x1c"),
       (6, "long word " * 20_000), (7, "!!! ??? 123"), (8, "\n\na line\nA line!\n\n")]
SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    """Odd rows as a written table, with extra columns whose names the operators use too."""
    path = str(tmp_path_factory.mktemp("odd") / "docs")
    prepare(spark).createDataFrame(ODD, SCHEMA).withColumns(
        {c: F.lit("extra") for c in ("score", "n_words", "line", "fingerprint", "spans", "licence")}).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def empty(odd):
    return odd.limit(0)
