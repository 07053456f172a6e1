"""Import a cohort from two CSV files: a gene x sample matrix and the samples' metadata.

The matrix has a line for each gene and a cell for each sample. Its lines are split in the
tasks that read them and turned into one row per gene and sample, so neither the number of
genes nor that of samples makes a wide table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import SCHEMAS

#: Texts that stand for a missing value.
MISSING = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
           "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")
#: Metadata columns of the cohort tables and their usual headers in the file.
METADATA_HEADERS = {"sample_code": "SampleID", "gender": "Gender", "das28": "das", "response_status": "Response status"}


def cells(line: Column) -> Column:
    """Cells of a CSV line. Quoted ones may hold commas, and quotes written twice."""
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',("(?:[^"]|"")*+"|[^,]*)'), F.lit(1))
    plain = lambda c: F.replace(F.substring(c, F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"'))
    return F.transform(found, lambda c: F.when(c.rlike('(?s)^".*"$'), plain(c)).otherwise(c))


def present(text: Column) -> Column:
    """``text``, or null where it stands for a missing value."""
    return F.when(~text.isin(*MISSING), text)


def decimal(text: Column) -> Column:
    """The decimal number that ``text`` spells, blanks around it ignored; null for anything else."""
    return F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), F.regexp_replace(text, r"\s", "").cast("double"))


def read_matrix_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``(samples, values)`` of a gene x sample file.

    ``samples`` has ``sample_id`` (place in the header, from 1) and ``sample_code``; ``values`` has
    ``sample_id``, ``probe_id`` and ``value``. A missing value, or a cell that a short line lacks, is
    null or absent; blank lines are skipped. A cell that is not a number fails. A gene's line
    must not hold line breaks.
    """
    lines = spark.read.text(path).where(F.trim("value") != "")
    header = lines.first()
    if header is None:
        raise ValueError(f"{path} has no header")
    names = spark.createDataFrame([header], "value string").select(F.posexplode(cells(F.col("value"))).alias("sample_id", "sample_code"))
    rows = lines.where(F.col("value") != header["value"]).select(cells(F.col("value")).alias("cells"))
    values = rows.select(F.col("cells")[0].alias("probe_id"), F.posexplode("cells").alias("sample_id", "cell")).where("sample_id > 0")
    return (names.where("sample_id > 0").select(F.col("sample_id").cast("long"), "sample_code"),
            values.select(F.col("sample_id").cast("long"), "probe_id", present(F.col("cell")).cast("double").alias("value")))


def read_metadata_csv(spark: SparkSession, path: str, headers: dict[str, str] = METADATA_HEADERS) -> DataFrame:
    """The columns that ``headers`` names, by their names in the cohort tables, missing values as null."""
    raw = spark.read.csv(path, header=True, multiLine=True, escape='"')
    types = {f.name: f.dataType for f in SCHEMAS["sample_meta"]}
    return raw.select(*(present(F.col(f"`{header}`")).cast(types[name]).alias(name) for name, header in headers.items()))


def _as_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` with all columns of a cohort table, null where it has none."""
    return df.select(*((F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS[name]))


def import_csv(spark: SparkSession, matrix_path: str, metadata_path: str, root: str,
               headers: dict[str, str] = METADATA_HEADERS) -> str:
    """Write the cohort tables of two CSV files to the new folder ``root``, on which every job can run.

    Each sample counts as one chip. Metadata rows of samples that the matrix lacks are kept under
    a negative id. Panels, label updates and chip records start empty.
    """
    samples, values = read_matrix_csv(spark, matrix_path)
    meta = read_metadata_csv(spark, metadata_path, headers).join(samples, "sample_code", "left")
    unmeasured = -F.shiftrightunsigned(F.xxhash64("sample_code"), 1) - 1
    tables = {
        "measurements": values.withColumn("run_id", F.col("sample_id")),
        "sample_meta": meta.withColumn("sample_id", F.coalesce("sample_id", unmeasured)),
        "probes": values.select("probe_id").distinct().withColumn("is_control", F.lit(False)),
    }
    for name in SCHEMAS:
        _as_table(tables.get(name, spark.range(0).select()), name).write.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return root
