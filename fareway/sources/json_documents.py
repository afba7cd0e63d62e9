"""Load tables from JSON documents, each one array of objects, and set unreadable elements aside."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareway.functions.payload import read_timestamp
from fareway.sources.changefeed import load_once
from fareway.sources.tables import snapshot_write
from fareway.workspace import materialize

_INTEGERS = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def _once(value: Column) -> Column:
    """A value that what follows doesn't compute again."""
    return F.explode_outer(F.array(value))


# Strings in JSON text; they hold no raw line breaks.
_STRINGS = r'"(?:[^"\\]++|\\.)*+"'


def _document_lines(spark: SparkSession, path: str) -> DataFrame:
    """A document's lines: ``opened`` is how many brackets a line leaves open, ``body`` the line without the array's own."""
    lines = spark.read.text(path).select(
        F.btrim("value", F.lit(" \t\r")).alias("line"), F.col("_metadata.file_path").alias("file"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place"),
    )
    bare = lines.where("line != ''").select("*", _once(F.regexp_replace("line", _STRINGS, "")).alias("bare"))
    opened = F.length(F.translate("bare", "]}", "")) - F.length(F.translate("bare", "[{", ""))
    counted = bare.select("*", _once(opened).alias("opened"))
    body = F.when((F.col("opened") == 1) & F.startswith("line", F.lit("[")), F.expr("substr(line, 2)")).when(
        (F.col("opened") == -1) & F.endswith("line", F.lit("]")), F.expr("left(line, length(line) - 1)")
    ).when((F.col("opened") == 0) & ~F.contains("bare", F.lit('"')), F.col("line"))
    return counted.select("file", "place", "opened", F.btrim(body, F.lit(" \t\r")).alias("body"))


def _has_whole_elements(lines: DataFrame) -> bool:
    """Whether every line holds whole elements, so that lines can be read apart from each other.

    An array may go on from one file to the next, in the order of their names.
    """
    filled, comma = F.col("body") != "", F.endswith("body", F.lit(","))
    files = lines.groupBy("file").agg(
        F.count_if(F.col("body").isNull()).alias("broken"), F.count_if(F.col("opened") == 1).alias("starts"),
        F.count_if(F.col("opened") == -1).alias("ends"), F.min_by("opened", "place").alias("first"),
        F.max_by("opened", "place").alias("last"), F.count_if(filled & ~comma).alias("without_comma"),
        F.max_by(~comma, F.when(filled, F.col("place"))).alias("ends_without_comma"),
    )
    inside = False
    for f in sorted(files.collect()):  # a row per file
        if f.broken or f.starts > 1 or f.ends > 1 or inside == bool(f.starts) or (f.starts and f.first != 1) or (f.ends and f.last != -1):
            return False
        # Only an array's last element has no comma after it.
        empty = f.starts and f.ends and f.ends_without_comma is None
        if f.without_comma != (1 if f.ends and not empty else 0) or (f.without_comma and not f.ends_without_comma):
            return False
        inside = not f.ends
    return not inside and not lines.isEmpty()


def read_elements(spark: SparkSession, path: str) -> DataFrame:
    """(element) as a variant, for every element of the arrays in the files at ``path``.

    Documents with whole elements on each line, such as one object a line, are
    split between tasks whatever their size.  Of other documents, each file is
    read by one task and may have up to 2 GB.  A file that isn't a JSON array
    fails the load.
    """
    lines = _document_lines(spark, path)
    if _has_whole_elements(lines):
        elements = F.when(F.col("opened") == -1, F.col("body")).otherwise(F.regexp_replace("body", ",$", ""))
        text = lines.select(F.concat(F.lit("["), elements, F.lit("]")).alias("value"))
    else:
        text = spark.read.text(path, wholetext=True)
    return text.select(F.explode(F.from_json("value", "array<variant>", {"mode": "FAILFAST"})).alias("element"))


def _typed(value: Column, kind: T.DataType) -> Column:
    """A variant as a column type that its JSON type fits exactly; else null."""
    json_type = F.schema_of_variant(value)
    if isinstance(kind, T.TimestampType):
        return F.when(json_type == "STRING", read_timestamp(F.try_variant_get(value, "$", "string")))
    number = json_type.isin(*_INTEGERS, "DOUBLE", "FLOAT") | json_type.startswith("DECIMAL")
    fits = {
        "bigint": json_type.isin(*_INTEGERS), "double": number, "boolean": json_type == "BOOLEAN", "string": json_type == "STRING",
    }[kind.simpleString()]
    return F.when(fits, F.try_variant_get(value, "$", kind.simpleString()))


def typed_elements(elements: DataFrame, schema: T.StructType) -> DataFrame:
    """(row, text): each element as a row of ``schema``, or its JSON text where it can't be one.

    An element must be an object with a value for the first column, and no
    value may be of another type than its column.  Other missing fields are
    null.
    """
    fields = F.try_variant_get("element", "$", "map<string,variant>")
    named = elements.select("element", _once(fields).alias("fields")).select(
        "element", _once(F.struct(*[F.try_element_at("fields", F.lit(f.name)).alias(f.name) for f in schema.fields])).alias("given"),
        F.col("fields").isNull().alias("other"),
    )
    typed = F.struct(*[_typed(F.col(f"given.{f.name}"), f.dataType).alias(f.name) for f in schema.fields])
    read = named.select("element", "given", "other", _once(typed).alias("row"))
    misfits = [
        F.col(f"given.{f.name}").isNotNull() & ~F.is_variant_null(f"given.{f.name}") & F.col(f"row.{f.name}").isNull()
        for f in schema.fields
    ]
    first_missing = F.col(f"row.{schema.fields[0].name}").isNull()
    bad = read.select("element", "row", _once(F.col("other") | first_missing | reduce(lambda a, b: a | b, misfits)).alias("bad"))
    return bad.select(F.when(~F.col("bad"), F.col("row")).alias("row"), F.when(F.col("bad"), F.to_json("element")).alias("text"))


def load_documents(
    spark: SparkSession, documents: dict[str, str], schemas: dict[str, T.StructType], folder: str, once: tuple[str, ...] = ()
) -> DataFrame:
    """Load each document into the table of its name below ``folder``; report its elements by outcome.

    A table is replaced whole, but those named in ``once`` are written only if
    they don't exist yet.  Rejected elements are kept in ``{folder}/rejected``
    with their table's name.
    """
    report = []
    for name, path in documents.items():
        read = materialize(typed_elements(read_elements(spark, path), schemas[name]), f"{folder}/elements/{name}")
        rows = read.where("row is not null").select("row.*")
        if name in once:
            load_once(rows, f"{folder}/tables/{name}")
        else:
            snapshot_write(rows, f"{folder}/tables/{name}")
        read.where("row is null").select("text").write.mode("overwrite").parquet(f"{folder}/rejected/table_name={name}")
        counts = [F.count("*"), F.count("row"), F.count_if(F.col("row").isNull())]
        names = ["elements", "loaded", "rejected"]
        report.append(read.agg(*[c.alias(n) for c, n in zip(counts, names)]).select(F.lit(name).alias("table_name"), *names))
    return reduce(DataFrame.unionByName, report)
