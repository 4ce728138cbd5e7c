"""Shared helpers for corpus operators: reading text, computing row keys and joining results back to documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.operators.joins import lookup_join
from tapehouse.session import new_scratch_folder, ship_package

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_session(spark: SparkSession) -> None:
    """Configure a session for the operators' Python workers.

    Ships this package to the workers and limits Arrow batches to 4 MB, unless the session already sets a limit. A task
    holds several copies of a batch outside the JVM heap, which would take hundreds of megabytes with Spark's default.
    """
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Prepare the session and read `<table_name>.parquet` from `folder`."""
    prepare_session(spark)
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{table_name}.parquet")


def to_utf8_bytes(text: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def row_key(*extra_columns: Column | str) -> Column:
    """Return a 16-byte hash key that identifies a document even if its id is null or non-unique.

    Only duplicate rows share a key.
    """
    return F.unhex(
        F.md5(F.concat_ws(":", "doc_id", F.xxhash64(to_utf8_bytes(), *extra_columns)))
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def attach(
    docs: DataFrame, join_key: Column, results: DataFrame, how: str
) -> DataFrame:
    """Join `results` on its `key` column, nesting the document columns in a `row` struct to avoid name collisions."""
    return lookup_join(
        docs.select(join_key.alias("key"), F.struct("*").alias("row")),
        results,
        ["key"],
        how,
    )


def replace_text(joined: DataFrame, new_text: Column) -> DataFrame:
    """Unnest the documents returned by `attach` and replace `text`, updating `n_chars` (if present) in changed rows."""
    row = F.col("row").withField("text", new_text)
    schema = joined.schema["row"].dataType
    if "n_chars" in schema.names:
        length = F.when(new_text.eqNullSafe(F.col("row.text")), F.col("row.n_chars"))
        row = row.withField(
            "n_chars",
            length.otherwise(F.length(new_text).cast(schema["n_chars"].dataType)),
        )
    return joined.select(row.alias("row")).select("row.*")


def materialise(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet in the shared scratch folder and read it back.

    Unlike a checkpoint, the stored data is compressed and columnar.
    """
    spark = df.sparkSession
    path = new_scratch_folder(spark)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
