"""File sources and sinks: CSV extracts, LIBSVM vectors, text lines, snapshots.

All writers replace the target folder and write in parallel, one part file
per task; nothing is merged on the driver. Readers take explicit schemas so
no pass over the data is spent on inference.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_name_from_path(path: str) -> str:
    """Name a view after its file: the last word before an optional ``.csv``.

    ``data/PATIENTS_X.csv`` gives ``PATIENTS_X``; a path that ends in no word
    is returned unchanged.
    """
    for text in (path.removesuffix(".csv"), path):
        word = re.split(r"\W", text)[-1]
        if word:
            return word
    return path


# How NULL is spelled in written CSV files, so it stays apart from empty text.
CSV_NULL = "\\N"
# Text that could be taken for it: backslashes and an N. It is written with one
# backslash more, which reading takes off again.
LIKE_NULL = r"^\\+N$"
# Quotes inside fields are doubled, so a backslash is a character like others,
# and white space at the edges of a field belongs to it.
CSV_FORMAT = {"header": True, "nullValue": CSV_NULL, "escape": '"',
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def csv_sink(df: DataFrame, path: str) -> str:
    """Write comma-separated text with a header row and every field quoted.

    An earlier output at ``path`` is replaced. Empty text is written as
    ``""`` and NULL as the marker ``\\N``, so both read back as they were, as
    do white space at the edges and text that looks like the marker. Every
    task writes its own part file.
    """
    marked = df.select(*[
        F.when(F.col(f.name).rlike(LIKE_NULL), F.concat(F.lit("\\"), f.name)).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema.fields])
    marked.write.mode("overwrite").options(**CSV_FORMAT, quoteAll=True).csv(path)
    return path


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header row, read without touching the data."""
    return spark.read.option("header", True).csv(path).columns


def csv_source(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    name: str | None = None,
    required: tuple[str, ...] | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read a CSV with a header by column name, with declared types.

    The header is checked first: a file lacking a ``required`` column (by
    default every column of ``schema``) is rejected with ``ValueError``.
    Columns are then taken by name, in schema order, whatever their position
    in the file. The result is registered as a temporary view named after the
    file unless ``name`` says otherwise.

    ``multi_line`` lets quoted fields span lines. Such files are read one
    task per file, which suits folders of part files as ``csv_sink`` writes
    them; turn it off for a few very large single files without line breaks
    inside fields, so Spark can split them.
    """
    header = csv_header(spark, path)
    lower = {h.lower(): h for h in header}
    need = required if required is not None else tuple(f.name for f in schema.fields)
    missing = [c for c in need if c.lower() not in lower]
    if missing:
        raise ValueError(f"{path}: header lacks required columns {missing}; found {header}")
    # Read every column as text under the file's own names, then cast by name.
    text_schema = T.StructType([T.StructField(h, T.StringType(), True) for h in header])
    raw = spark.read.options(**CSV_FORMAT, multiLine=multi_line).schema(text_schema).csv(path)
    cols = []
    for f in schema.fields:
        src = lower.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            text = F.col(src)
            cols.append(F.when(text.rlike(LIKE_NULL), F.substring(text, 2, F.length(text))).otherwise(text).alias(f.name))
        else:
            cols.append(F.col(src).try_cast(f.dataType).alias(f.name))
    df = raw.select(*cols)
    df.createOrReplaceTempView(name or table_name_from_path(path.rstrip("/")))
    return df


def has_text(schema: T.StructType) -> bool:
    """Whether a column is text, which may hold line breaks."""
    return any(isinstance(f.dataType, T.StringType) for f in schema.fields)


def written_extract(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` with :func:`csv_sink` and return the rows as the files hold them.

    Files without a text column have no line breaks inside fields, so Spark
    may split them.
    """
    return csv_source(df.sparkSession, csv_sink(df, path), df.schema, multi_line=has_text(df.schema))


def libsvm_sink(examples: DataFrame, path: str, label_col: str = "label",
                features_col: str = "features") -> str:
    """Write ``label index:value ...`` lines, indices from 1.

    ``features`` may be an ML vector or an array of doubles; arrays are
    written densely, so zero entries appear too.
    """
    from pyspark.ml.functions import array_to_vector

    feats = F.col(features_col)
    if isinstance(examples.schema[features_col].dataType, T.ArrayType):
        feats = array_to_vector(feats)
    (examples.select(F.col(label_col).cast("double").alias("label"), feats.alias("features"))
        .write.mode("overwrite").format("libsvm").save(path))
    return path


def libsvm_source(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """Read LIBSVM lines back as ``label`` and a dense ``features`` array.

    The width is fixed to ``num_features`` so every row has the same size
    whatever indices its line happens to mention.
    """
    from pyspark.ml.functions import vector_to_array

    df = (spark.read.format("libsvm").option("numFeatures", num_features).load(path))
    return df.select("label", vector_to_array("features").alias("features"))


def text_sink(lines: DataFrame, path: str, num_files: int | None = None) -> str:
    """Write one text line per row of a single string column.

    ``num_files`` spreads the lines over that many part files by a round-robin
    repartition; by default every task writes its own file.
    """
    if num_files is not None:
        lines = lines.repartition(num_files)
    lines.write.mode("overwrite").text(path)
    return path


def snapshot_table(df: DataFrame, path: str) -> DataFrame:
    """Store a result as a Parquet table and return the stored copy.

    Later steps read the written files, not a recomputation of ``df``, and
    the lineage ends at the stored copy.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
