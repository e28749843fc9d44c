"""Reading the text tables and storing intermediate ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.session import new_run_dir
from pulsegrid.sources.tables import table_path

# White space that separates words: the ASCII blanks, and nothing else.
BLANKS = r"[\x20\x09-\x0D]+"
WORDS = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The text table ``name`` with the columns its files hold."""
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a fresh folder in the cluster's shared storage.

    What reads it later neither computes it again nor depends on the executors
    that made it.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def filled(text: str | Column) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def count_words(text: str | Column) -> Column:
    """Number of words of a text; null has none."""
    return F.regexp_count(filled(text), F.lit(WORDS)).cast("long")
