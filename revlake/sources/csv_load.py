"""Loading raw CSV exports into typed tables with the fixed source schemas.

The exports follow RFC 4180: a header row, double-quoted fields that may
hold commas, quotes (doubled) and line breaks, UTF-8 text, ISO dates and
timestamps. A NULL is an empty unquoted field and an empty string a quoted
empty field. Types are never inferred; a line whose fields do not parse to
the schema is kept whole in a quarantine table instead of being dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlake.sources import schemas

CORRUPT = "_corrupt_record"

# Spark maps a field equal to ``nullValue`` to NULL. Giving it a value no
# export contains keeps quoted empty fields as empty strings, while empty
# unquoted fields still read as NULL.
_NULL_SENTINEL = "\u0000"

READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "nullValue": _NULL_SENTINEL,
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Writer settings producing the same format, for exporting tables.
WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Parse one exported table; unparseable lines keep their text in ``_corrupt_record``."""
    schema = T.StructType([*schemas.ALL_SOURCES[name].fields,
                           T.StructField(CORRUPT, T.StringType())])
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def split_loaded(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows, rejected lines) of a parsed export.

    Rejected rows keep the raw line in ``_corrupt_record`` next to whatever
    fields did parse, which helps whoever repairs the export (Spark also
    refuses queries over a raw CSV scan that read the raw line alone).
    """
    bad = F.col(CORRUPT).isNotNull()
    return parsed.where(~bad).drop(CORRUPT), parsed.where(bad).select(CORRUPT, *[
        c for c in parsed.columns if c != CORRUPT])


def export_csv(df: DataFrame, path: str, rows_per_file: int = 500_000) -> str:
    """Write ``df`` in the export format (replacing ``path``).

    Fields may hold line breaks, so a file is read whole by one task; files of
    ``rows_per_file`` rows at most keep that task small.
    """
    df.write.mode("overwrite").options(**WRITE_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)
    return path


def load_report(name: str, loaded: DataFrame, rejected: DataFrame,
                source: DataFrame) -> DataFrame:
    """Rows loaded and rejected, and loaded rows equal to a source row.

    ``intersectAll`` keeps multiplicity and treats NULLs as equal, so
    ``rows_matching`` equals ``rows_loaded`` exactly when the load
    reproduced the source row for row.
    """
    matching = loaded.intersectAll(source.select(*loaded.columns))
    return loaded.agg(F.count(F.lit(1)).alias("rows_loaded")).select(
        F.lit(name).alias("table_name"), "rows_loaded",
        rejected.agg(F.count(F.lit(1))).scalar().alias("rows_rejected"),
        matching.agg(F.count(F.lit(1))).scalar().alias("rows_matching"))


def load_exports(spark: SparkSession, export_dir: str, target_dir: str,
                 reference: dict[str, DataFrame] | None = None) -> DataFrame:
    """Load every exported source table under ``export_dir``.

    Each table is parsed with its fixed schema and written once, to
    ``<target_dir>/<table>``: typed rows under ``outcome=loaded``, unparseable
    lines under ``outcome=rejected``. With ``reference`` tables given,
    the report also counts loaded rows that equal a reference row.
    """
    from revlake.sources.sinks import write_table

    reports = []
    for name in schemas.WAREHOUSE_SOURCES:
        outcome = F.when(F.col(CORRUPT).isNull(), "loaded").otherwise("rejected")
        parsed = read_csv_table(spark, f"{export_dir}/{name}", name).withColumn("outcome", outcome)
        path = write_table(parsed, f"{target_dir}/{name}", partition_by=["outcome"])
        stored = spark.read.schema(parsed.schema).parquet(path)
        loaded = split_loaded(stored.where("outcome = 'loaded'").drop("outcome"))[0]
        rejected = split_loaded(stored.where("outcome = 'rejected'").drop("outcome"))[1]
        source = reference[name] if reference else loaded
        reports.append(load_report(name, loaded, rejected, source))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
