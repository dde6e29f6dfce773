"""Intermediate tables and small text expressions shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import new_run_dir

#: A word: a run of anything but those characters.
WORD = r"[^\x20\x09-\x0D]+"
#: Rows and bytes of an Arrow batch that carries whole texts, at most; a longer text is a batch of its own.
TEXT_ROWS_PER_BATCH, TEXT_BYTES_PER_BATCH = 1000, 16 << 20


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once into the shared work folder and read it back.

    A result that several later steps read is computed a single time, and its
    lineage ends in files that outlive any executor.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def limit_text_batches(df: DataFrame, rows: int = TEXT_ROWS_PER_BATCH) -> None:
    """Keep Arrow batches of whole texts small on the session of ``df``."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(TEXT_BYTES_PER_BATCH))


def words(text: Column) -> Column:
    """The words of a text, in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")
