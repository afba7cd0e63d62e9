"""Training samples from labelled documents, and models fitted in one task."""

from __future__ import annotations

import math
import pickle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareway.llm.shipping import ship_by_value
from fareway.workspace import materialize, new_run_dir


def fold(doc_id: str, folds: int) -> Column:
    """A stable number below ``folds`` for every document; a null id falls in fold 0."""
    number = F.crc32(F.col(doc_id).cast("string").cast("binary"))
    return F.coalesce(F.pmod(number, F.lit(folds)), F.lit(0))


def highest_hash(wanted: int, rows: int) -> int:
    """A 64-bit hash that some more than ``wanted`` of ``rows`` different ids lie below.

    The margin is ten times the deviation to expect, so too few ids never
    happens in practice; it would only make a sample smaller.
    """
    share = min(1.0, (wanted + 10 * math.sqrt(wanted) + 100) / rows)
    return min(int(share * 2**64) - 2**63, 2**63 - 1)


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, rows: int) -> DataFrame:
    """(doc_id, text, label) of at most ``rows`` labelled documents, chosen by a hash of their id.

    Only labels whose document exists count, and all of them are taken if
    they are no more than ``rows``.  Otherwise each label keeps its share, but
    a rare one gets up to a fiftieth of the rows.  A document that comes more
    than once is one row, with one of its texts.
    """
    known = docs.where("doc_id is not null").select("doc_id").distinct()
    usable = labels.where(F.col(target).isin(0, 1)).groupBy("doc_id").agg(F.max(target).cast("int").alias("label"))
    usable = materialize(usable.join(known, "doc_id"), new_run_dir(docs.sparkSession, "labelled"))
    counts = {r.label: r["count"] for r in usable.groupBy("label").count().collect()}
    total = sum(counts.values())
    shares = {label: n if total <= rows else max(rows * n // total, min(n, rows // 50)) for label, n in counts.items()}
    if counts:
        common = max(counts, key=counts.get)
        shares[common] = min(counts[common], rows - sum(n for label, n in shares.items() if label != common))
    place = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id"))
    limit = F.coalesce(*[F.when(F.col("label") == label, n) for label, n in shares.items()], F.lit(0))
    # Ids with higher hashes can't be among the first, so one task can put the others of a label in order.
    highest = [F.when(F.col("label") == label, highest_hash(n, counts[label])) for label, n in shares.items()]
    near = usable.where(F.xxhash64("doc_id") <= F.coalesce(*highest, F.lit(0)))
    # At most ``rows`` ids, so they can go to every executor.
    chosen = near.withColumn("_place", place).where(F.col("_place") <= limit).drop("_place")
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return texts.groupBy("doc_id").agg(
        F.min_by("text", F.xxhash64("text")).alias("text"), F.first("label").alias("label")
    )


def fit_in_task(sample: DataFrame, fit):
    """The model that ``fit`` makes of all (UTF-8 text, label) rows, read by one task in a fixed order."""

    def run(batches):
        rows = (
            (text or b"", label)
            for batch in batches
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
        )
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(rows))], pa.binary())], ["model"])

    ordered = (
        sample.select(F.encode("text", "UTF-8").alias("text"), "label", F.xxhash64("doc_id", "text").alias("place"))
        .repartition(1).sortWithinPartitions("place").select("text", "label")
    )
    found = ordered.mapInArrow(run, "model binary").first()
    return pickle.loads(bytes(found.model)) if found else None


ship_by_value(__name__)
