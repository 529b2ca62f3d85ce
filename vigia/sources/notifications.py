"""Read raw case notifications and the monthly climate panel.

Columns are selected by name, never by position, and a missing required
column fails the read before any data is scanned (only file footers or the
CSV header are touched).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigia.functions.calendar import month_of, year_of

# Columns every notification export must carry, in the order the fact uses them.
REQUIRED_COLUMNS = (
    "departamento", "provincia", "distrito", "ubigeo", "diresa", "ano", "semana",
    "enfermedad", "diagnostic", "edad", "tipo_edad", "sexo",
)

# All fourteen columns of an export, in the order it delivers them.
RAW_COLUMNS = (
    "departamento", "provincia", "distrito", "localidad", "enfermedad", "ano", "semana",
    "diagnostic", "diresa", "ubigeo", "localcod", "edad", "tipo_edad", "sexo",
)

CLIMATE_COLUMNS = ("departamento", "aniomes", "t2m", "rh2m", "prec")


class MissingColumnsError(ValueError):
    """A source lacks columns that the job needs."""

    def __init__(self, source: str, missing: Sequence[str]):
        self.missing = tuple(missing)
        super().__init__(f"{source} lacks required column(s): {', '.join(self.missing)}")


def text_schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def require_columns(df: DataFrame, required: Sequence[str], source: str) -> None:
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(source, missing)


def _open(spark: SparkSession, path: str, fmt: str, sep: str, encoding: str, line_breaks: bool = True) -> DataFrame:
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return (
            spark.read.option("header", True).option("sep", sep).option("encoding", encoding)
            .option("inferSchema", False).option("multiLine", line_breaks).option("escape", '"').csv(path)
        )
    raise ValueError(f"unsupported format {fmt!r}")


def read_cases(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    sep: str = ";",
    encoding: str = "UTF-8",
    columns: Sequence[str] = REQUIRED_COLUMNS,
    optional: Sequence[str] = (),
    line_breaks: bool = True,
) -> DataFrame:
    """Raw notifications as text, one row per input row, values untouched.

    ``columns`` must all be present; ``optional`` ones are kept when the
    export has them. With optional columns the export's column order is
    kept. Columns not asked for are never read from a columnar file. Quoted
    CSV values may hold line breaks, so one task reads a whole CSV file. With
    ``line_breaks`` false every line is a row, and large files are split over
    many tasks.
    """
    raw = _open(spark, path, fmt, sep, encoding, line_breaks)
    require_columns(raw, columns, path)
    if optional:
        wanted = set(columns) | {c for c in optional if c in set(raw.columns)}
        columns = [c for c in RAW_COLUMNS if c in wanted] + [c for c in columns if c not in RAW_COLUMNS]
    return raw.select(*[F.col(c).cast("string").alias(c) for c in columns])


def read_cases_stream(
    spark: SparkSession,
    directory: str,
    file_glob: str,
    columns: Sequence[str] = RAW_COLUMNS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Raw notifications as a stream of Parquet files arriving in ``directory``."""
    reader = spark.readStream.schema(text_schema(columns)).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(directory)


def read_covariates(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    sep: str = ",",
    encoding: str = "UTF-8",
) -> DataFrame:
    """Monthly climate per region with typed measures, repeats kept, plus ano and mes."""
    raw = _open(spark, path, fmt, sep, encoding)
    require_columns(raw, CLIMATE_COLUMNS, path)
    return raw.select(
        F.col("departamento").cast("string").alias("departamento"),
        F.col("aniomes").cast("int").alias("aniomes"),
        year_of("aniomes").alias("ano"),
        month_of("aniomes").alias("mes"),
        F.col("t2m").cast("double").alias("t2m"),
        F.col("rh2m").cast("double").alias("rh2m"),
        F.col("prec").cast("double").alias("prec"),
    )
