"""The incremental lakehouse: land, stage, enrich and maintain the gold tables.

Streaming queries, each run until caught up and then stopped, resuming from
their checkpoints on the next run:

1. Landing appends every topic message, unparsed, with a text copy of its
   payload.
2. The model query reads the landed messages and the backfill change feed
   as one unioned stream (one writer for both flows).  Each micro-batch is
   staged (typed rows, duplicates kept; commits that rewrite rows skipped),
   its bad payloads are quarantined, and it is enriched into the wide table
   by the stored join specification where a chosen table reads that.
3. After the run, the new staged or enriched rows are reduced to a row per key
   and merged into each table (see ``streaming.keyed``): new keys are appended,
   and only buckets with changed rows are written anew.

The landed messages, staging, the wide table and the logs keep one folder per
micro-batch, so a restart adds nothing twice.  Lookups are read when
a micro-batch runs; refresh them between runs, never under a running stream.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.functions.payload import decode_payload
from fareway.operators.joins import read_spec, wide_table
from fareway.operators.scd import pick_by_key, pick_by_rare_key, rejects, scd2, valid_rows
from fareway.plans.model import (
    BOOKING_COLUMNS,
    DRIVER_COLUMNS,
    FACT_COLUMNS,
    FACT_KEYS,
    LOCATION_ATTRIBUTES,
    LOCATION_KEY,
    LOCATION_SEQUENCE,
    PASSENGER_COLUMNS,
    PAYMENT_COLUMNS,
    with_city_revision,
    with_city_version,
)
from fareway.plans.quality import QUARANTINE_COLUMNS, quarantine_frame
from fareway.plans.staging import (
    SOURCE_BACKFILL, SOURCE_LIVE, SOURCE_REPLAYED, arrival_order, backfill_rides, first_arrival_order, live_rides,
)
from fareway.schemas import BACKFILL_SCHEMA, ENVELOPE_SCHEMA, LOOKUP_TABLES, REPAIRED_SCHEMA, RIDE_COLUMNS
from fareway.streaming.appended import read_table_rows, write_batch_once
from fareway.streaming.keyed import (
    merge_changes, read_batch, read_if_there, read_snapshot, unsorted_buckets, write_batch,
)
from fareway.streaming.sources import change_feed_stream, topic_stream
from fareway.workspace import new_run_dir, stream_path, table_path

GOLD_TABLES = [
    "dim_passengers",
    "dim_drivers",
    "dim_payments",
    "dim_booking",
    "fact_rides",
    "dim_location",
    "ride_current_state",
]

# Further tables the model query can keep up to date from the same micro-batches.
EXTRA_TABLES = [
    "passengers_latest",
    "passenger_contact_history",
    "driver_rating_history",
    "first_seen_rides",
]

# Tables that also need the log of city revisions.
KEYED_FACT_TABLES = ["fact_rides_keyed", "dim_location_history"]

PASSENGER_ATTRIBUTES = ["passenger_name", "passenger_email", "passenger_phone"]
DRIVER_ATTRIBUTES = ["driver_rating", "driver_phone"]

# Names the flow that a row of the unioned stream comes from.
FLOW = "_flow"


LANDED = "rides_raw"
# Repaired copies of landed messages (see ``streaming.replay``).
REPAIRED = "rides_repaired"


@dataclass(frozen=True)
class LakehouseLayout:
    """Where one lakehouse keeps its tables and stream progress.

    Landed messages and their progress may lie in another folder,
    ``landed_base``, so that derived tables can start anew beside them.
    :func:`open_lakehouse` gives the layout of a stored lakehouse.
    """

    base: str
    landed_base: str | None = None

    def table(self, name: str) -> str:
        return f"{self._home(name in (LANDED, REPAIRED))}/tables/{name}"

    def _home(self, landed: bool) -> str:
        return self.landed_base or self.base if landed else self.base

    def changes(self, name: str) -> str:
        return f"{self.base}/changes/{name}"

    def rejects(self, name: str) -> str:
        return f"{self.base}/rejects/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self._home(name == 'landing')}/checkpoints/{name}"

    @property
    def landing(self) -> str:
        return self.table(LANDED)


def open_lakehouse(spark: SparkSession, folder: str) -> LakehouseLayout:
    """The layout of the lakehouse in ``folder``, with its derived tables where the last rebuild left them."""
    folder = folder.rstrip("/")
    rebuilds = read_if_there(spark, f"{folder}/rebuilds")
    last = None if rebuilds is None else rebuilds.orderBy(F.desc("finished_at")).first()
    return LakehouseLayout(folder) if last is None else LakehouseLayout(f"{folder}/{last.derived}", folder)


def reset_derived(layout: LakehouseLayout) -> LakehouseLayout:
    """The same landed messages without any derived table or its progress.

    Later runs on the new layout rebuild every derived table from the start.
    Nothing is deleted; the tables before it stay for comparison and are
    retired by whatever manages the shared storage.
    """
    landed = layout.landed_base or layout.base
    return LakehouseLayout(f"{landed}/derived-{uuid.uuid4().hex}", landed)


def use_derived(spark: SparkSession, layout: LakehouseLayout) -> None:
    """Note in the lakehouse's folder that its derived tables are now those of ``layout``."""
    name = layout.base.rsplit("/", 1)[-1]
    note = spark.range(1).select(F.lit(name).alias("derived"), F.current_timestamp().alias("finished_at"))
    note.write.mode("append").parquet(f"{layout.landed_base}/rebuilds")


@dataclass(frozen=True)
class Inputs:
    """Where the topic, the backfill feed, the lookups and the spec come from."""

    topic_path: str
    backfill_path: str
    lookup_paths: dict[str, str]
    spec_path: str
    topic_format: str = "parquet"
    topic_options: dict | None = None
    max_files_per_batch: int | None = None
    revisions_path: str | None = None

    @classmethod
    def from_folder(cls, root: str) -> "Inputs":
        """Inputs laid out as one Parquet table per name in one folder."""
        return cls(
            topic_path=stream_path(root, "ride_messages"),
            backfill_path=stream_path(root, "ride_backfill"),
            lookup_paths={n: table_path(root, n) for n in LOOKUP_TABLES},
            spec_path=table_path(root, "join_spec"),
            revisions_path=table_path(root, "city_revisions"),
        )


def land_messages(stream: DataFrame) -> DataFrame:
    """Every message with its envelope and a UTF-8 text copy of its payload."""
    return stream.select(*[c.name for c in ENVELOPE_SCHEMA.fields], decode_payload("value").alias("rides"))


def run_landing(spark: SparkSession, inputs: Inputs, layout: LakehouseLayout) -> None:
    """Append the topic's new messages to the landing table, then stop."""
    stream = topic_stream(
        spark, inputs.topic_path, inputs.topic_format, inputs.topic_options, inputs.max_files_per_batch
    )
    query = (
        land_messages(stream)
        .writeStream.foreachBatch(lambda df, bid: write_batch_once(df, layout.landing, bid))
        .option("checkpointLocation", layout.checkpoint("landing"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def landed_and_backfill(spark: SparkSession, inputs: Inputs, layout: LakehouseLayout) -> DataFrame:
    """The landed messages, those repaired since, and the backfill feed as one stream."""
    reader = spark.readStream.schema(REPAIRED_SCHEMA).option("recursiveFileLookup", True)
    if inputs.max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", inputs.max_files_per_batch)
    # A pattern, as most lakehouses have no repaired messages.
    both = layout.landing.removesuffix(LANDED) + f"{{{LANDED},{REPAIRED}}}"
    live = reader.parquet(both).withColumn(FLOW, F.when(F.col("repaired"), SOURCE_REPLAYED).otherwise(SOURCE_LIVE))
    back = change_feed_stream(spark, inputs.backfill_path).withColumn(FLOW, F.lit(SOURCE_BACKFILL))
    live_cols = [c.name for c in ENVELOPE_SCHEMA.fields]
    back_cols = [f.name for f in BACKFILL_SCHEMA.fields]
    return live.select(FLOW, *live_cols).unionByName(back.select(FLOW, *back_cols), allowMissingColumns=True)


def _current_state_changes(staged: DataFrame) -> DataFrame:
    """Per ride, the micro-batch's last row and row count."""
    rows = valid_rows(staged, ["ride_id"])
    return pick_by_rare_key(rows, ["ride_id"], _CURRENT_COLUMNS, arrival_order(), True, "deliveries")


_CURRENT_COLUMNS = RIDE_COLUMNS + ["arrival", "source", "partition", "offset"]


def _current_state_reduce(rows: DataFrame) -> DataFrame:
    """Fold stored and new per-ride rows: the last row and the total deliveries."""
    picked = rows.groupBy("ride_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in _CURRENT_COLUMNS if c != "ride_id"]), arrival_order()).alias("_row"),
        F.sum("deliveries").alias("deliveries"),
    )
    return picked.select(
        *[F.col(c) if c == "ride_id" else F.col(f"_row.{c}").alias(c) for c in _CURRENT_COLUMNS],
        F.col("deliveries").cast("bigint").alias("deliveries"),
    )


def _location_changes(wide: DataFrame) -> DataFrame:
    cols = [LOCATION_KEY, LOCATION_SEQUENCE, *LOCATION_ATTRIBUTES]
    return valid_rows(wide.select(*cols), [LOCATION_KEY], [LOCATION_SEQUENCE]).distinct()


def _location_history(versions: DataFrame) -> DataFrame:
    return scd2(versions, [LOCATION_KEY], LOCATION_SEQUENCE, LOCATION_ATTRIBUTES)


def _revision_changes(seen: DataFrame) -> DataFrame:
    """The distinct city revisions that a micro-batch's rides saw."""
    revised = valid_rows(seen, [LOCATION_KEY], ["revised_at"])
    return revised.select(
        LOCATION_KEY, F.col("_v.city").alias("pickup_city_name"), F.col("_v.state").alias("pickup_state"),
        F.col("_v.region").alias("pickup_region"), "revised_at",
    ).distinct()


def _revision_history(versions: DataFrame) -> DataFrame:
    return scd2(versions, [LOCATION_KEY], "revised_at", LOCATION_ATTRIBUTES)


def _latest_order() -> F.Column:
    return F.struct(F.col("booking_timestamp"), arrival_order())


_ORDER_COLUMNS = ["booking_timestamp", "arrival", "source", "partition", "offset", "ride_id"]


def _latest_changes(staged: DataFrame) -> DataFrame:
    rows = staged.where(F.col("passenger_id").isNotNull() & F.col("booking_timestamp").isNotNull())
    cols = ["passenger_id", *PASSENGER_ATTRIBUTES, *_ORDER_COLUMNS]
    return pick_by_key(rows, ["passenger_id"], cols, _latest_order(), last=True)


def _latest_reduce(rows: DataFrame) -> DataFrame:
    cols = ["passenger_id", *PASSENGER_ATTRIBUTES, *_ORDER_COLUMNS]
    return pick_by_key(rows, ["passenger_id"], cols, _latest_order(), last=True)


def _history_changes(staged: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    rows = valid_rows(staged, [key], ["booking_timestamp"])
    per_seq = rows.groupBy(key, "booking_timestamp").agg(F.max(F.struct(*[F.col(a) for a in attributes])).alias("_a"))
    return per_seq.select(key, "booking_timestamp", *[F.col(f"_a.{a}").alias(a) for a in attributes])


def _first_delivery_changes(staged: DataFrame) -> DataFrame:
    """Per ride on the topic, this micro-batch's first delivery and delivery count."""
    live = staged.where((F.col("source") == "live") & F.col("ride_id").isNotNull())
    rows = live.select("ride_id", "partition", "offset", F.col("arrival").alias("timestamp"))
    return pick_by_key(rows, ["ride_id"], ["ride_id", "partition", "offset", "timestamp"],
                       F.struct("timestamp", "partition", "offset"), False, "deliveries")


def _delivery_order() -> F.Column:
    return F.struct("timestamp", "partition", "offset")


def _first_delivery_reduce(changes: DataFrame) -> DataFrame:
    return pick_by_key(changes, ["ride_id"], ["ride_id", "partition", "offset", "timestamp"], _delivery_order(), last=False)


@dataclass(frozen=True)
class MaintainedTable:
    """How a keyed table follows the staged rows of each micro-batch.

    ``source`` names the rows it follows: ``staged``, ``wide`` (with the
    lookups) or ``seen`` (with the city revision each ride saw as well).
    Those without ``required`` values go to the table's rejects.  ``changes``
    reduces new rows; the rest is passed to :func:`merge_changes`.
    """

    changes: Callable[[DataFrame], DataFrame]
    reduce: Callable[[DataFrame], DataFrame]
    keys: list[str]
    required: tuple[list[str], list[str]] | None = None
    source: str = "staged"
    derive: Callable[[DataFrame], DataFrame] | None = None
    first_by: Callable[[], F.Column] | None = None
    keep_versions: bool = False


# Where the rows that tables follow are stored.
SOURCE_TABLES = {"staged": "stg_rides", "wide": "silver_obt"}


def _first_seen(key: str, columns: list[str], source: str = "staged") -> MaintainedTable:
    """A table of each key's first row in arrival order."""
    kept = list(dict.fromkeys([key, *columns, "arrival", "source", "partition", "offset", "ride_id"]))
    pick = pick_by_rare_key if key == "ride_id" and source in SOURCE_TABLES else pick_by_key  # most rides arrive once

    def first(rows: DataFrame) -> DataFrame:
        return pick(rows, [key], kept, first_arrival_order(), last=False)

    return MaintainedTable(
        lambda rows: first(valid_rows(rows, [key])), first, [key], ([key], []), source, first_by=first_arrival_order
    )


def _history(key: str, attributes: list[str]) -> MaintainedTable:
    def changes(rows: DataFrame) -> DataFrame:
        return _history_changes(rows, key, attributes)

    return MaintainedTable(
        changes, changes, [key], ([key], ["booking_timestamp"]),
        derive=lambda rows: scd2(rows, [key], "booking_timestamp", attributes),
    )


MAINTAINED = {
    "dim_passengers": _first_seen("passenger_id", PASSENGER_COLUMNS),
    "dim_drivers": _first_seen("driver_id", DRIVER_COLUMNS),
    "dim_payments": _first_seen("payment_method_id", PAYMENT_COLUMNS, "wide"),
    "dim_booking": _first_seen("ride_id", BOOKING_COLUMNS),
    "fact_rides": _first_seen("ride_id", FACT_COLUMNS, "wide"),
    "dim_location": MaintainedTable(
        _location_changes, DataFrame.distinct, [LOCATION_KEY], ([LOCATION_KEY], [LOCATION_SEQUENCE]), "wide", _location_history
    ),
    "ride_current_state": MaintainedTable(
        _current_state_changes, _current_state_reduce, ["ride_id"], (["ride_id"], []), keep_versions=True
    ),
    "passengers_latest": MaintainedTable(_latest_changes, _latest_reduce, ["passenger_id"]),
    "passenger_contact_history": _history("passenger_id", PASSENGER_ATTRIBUTES),
    "driver_rating_history": _history("driver_id", DRIVER_ATTRIBUTES),
    "first_seen_rides": MaintainedTable(
        _first_delivery_changes, _first_delivery_reduce, ["ride_id"], first_by=_delivery_order
    ),
    "fact_rides_keyed": _first_seen("ride_id", [*FACT_COLUMNS, *FACT_KEYS, "revised_at"], "seen"),
    "dim_location_history": MaintainedTable(
        _revision_changes, DataFrame.distinct, [LOCATION_KEY], source="seen", derive=_revision_history
    ),
}

# The rest of a quarantined message, stored beside the reason so that it can be replayed.
QUARANTINED_MESSAGE = tuple(c.name for c in ENVELOPE_SCHEMA.fields if c.name not in QUARANTINE_COLUMNS)

PUBLISHED = {
    "dim_passengers": PASSENGER_COLUMNS,
    "dim_drivers": DRIVER_COLUMNS,
    "dim_payments": PAYMENT_COLUMNS,
    "dim_booking": BOOKING_COLUMNS,
    "fact_rides": FACT_COLUMNS,
    "ride_current_state": [*RIDE_COLUMNS, "arrival", "deliveries"],
}


def process_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, inputs: Inputs, layout: LakehouseLayout, tables: list[str]
) -> None:
    """Stage, quarantine and enrich one micro-batch, and set aside the rows that the chosen tables can't take."""
    messages = batch.where(F.col(FLOW) != SOURCE_BACKFILL).select(*[c.name for c in ENVELOPE_SCHEMA.fields], FLOW)
    back_rows = batch.where(F.col(FLOW) == SOURCE_BACKFILL).select(*[f.name for f in BACKFILL_SCHEMA.fields])
    live_rows = live_rides(messages, keep=(FLOW,)).withColumn("source", F.col(FLOW)).drop(FLOW)
    write_batch(backfill_rides(back_rows).unionByName(live_rows), layout.table("stg_rides"), batch_id)
    staged = wide = read_batch(spark, layout.table("stg_rides"), batch_id)
    if "quarantine" in tables:
        landed = messages.where(F.col(FLOW) == SOURCE_LIVE)
        write_batch(quarantine_frame(landed, keep=QUARANTINED_MESSAGE), layout.table("quarantine"), batch_id)
    needed = {MAINTAINED[n].source for n in tables if n in MAINTAINED}
    if "silver_obt" in tables or needed & {"wide", "seen"}:
        lookups = {n: spark.read.parquet(p) for n, p in inputs.lookup_paths.items()}
        spec = read_spec(spark.read.parquet(inputs.spec_path))
        write_batch(wide_table(staged, spec, lookups), layout.table("silver_obt"), batch_id)
        wide = read_batch(spark, layout.table("silver_obt"), batch_id)
    sources = {"staged": staged, "wide": wide}
    if "seen" in needed:
        seen = with_city_revision(wide, spark.read.parquet(inputs.revisions_path))
        sources["seen"] = seen.withColumn("revised_at", F.col("_v.updated_at"))
    chosen = {n: MAINTAINED[n] for n in tables if n in MAINTAINED}

    def set_aside(source: str, columns: set[str]) -> None:
        write_batch(rejects(sources[source], sorted(columns)), layout.rejects(source), batch_id)
        rejected[source] = read_batch(spark, layout.rejects(source), batch_id)

    def log(name: str) -> None:
        table = chosen[name]
        if table.required:
            write_batch(rejects(rejected[table.source], *table.required), layout.rejects(name), batch_id)
        if table.source not in SOURCE_TABLES:  # revisions may have been replaced by the time of the merge
            write_batch(table.changes(sources[table.source]), layout.changes(name), batch_id)

    # Where several tables follow the same rows, one pass finds the few that any of them rejects.
    rejected = dict(sources)
    required = {s: [t.required for t in chosen.values() if t.source == s and t.required] for s in needed}
    shared = {s: {c for keys, sequence in r for c in [*keys, *sequence]} for s, r in required.items() if len(r) > 1}
    run_concurrently([lambda s=s, columns=columns: set_aside(s, columns) for s, columns in shared.items()])
    run_concurrently([lambda name=name: log(name) for name in chosen])


def run_concurrently(updates: list, workers: int = 8) -> None:
    """Run independent table updates as concurrent Spark jobs.

    Each update reads this micro-batch's stored rows and writes its own
    table, so they share nothing; running them side by side keeps the
    cluster busy while one update waits on a small job.  The first failure
    is raised after all have finished.
    """
    if not updates:
        return
    with ThreadPoolExecutor(max_workers=min(workers, len(updates))) as pool:
        futures = [pool.submit(u) for u in updates]
    for f in futures:
        f.result()


def run_model(
    spark: SparkSession, inputs: Inputs, layout: LakehouseLayout, tables: list[str] | None = None
) -> None:
    """Process every landed message and backfill commit not yet processed, then stop.

    Rows staged by an earlier run that broke off are merged as well.
    """
    chosen = list(["quarantine", *GOLD_TABLES] if tables is None else tables)
    processed: list[int] = []

    def process(batch: DataFrame, batch_id: int) -> None:
        process_batch(spark, batch, batch_id, inputs, layout, chosen)
        processed.append(batch_id)

    query = (
        landed_and_backfill(spark, inputs, layout)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", layout.checkpoint("model"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

    def merge(name: str) -> None:
        table = MAINTAINED[name]
        stored = SOURCE_TABLES.get(table.source)
        merge_changes(
            spark, layout.table(stored) if stored else layout.changes(name), layout.table(name), table.reduce, table.keys,
            table.derive, table.first_by and table.first_by(), changes_of=table.changes if stored else None,
            keep_versions=table.keep_versions, newest=max(processed, default=None),
        )

    with unsorted_buckets(spark):
        run_concurrently([lambda name=name: merge(name) for name in chosen if name in MAINTAINED])


def run_lakehouse(
    spark: SparkSession, inputs: Inputs, layout: LakehouseLayout, tables: list[str] | None = None
) -> None:
    """One triggered incremental run: landing, then staging, enrichment and gold."""
    run_landing(spark, inputs, layout)
    run_model(spark, inputs, layout, tables)


def table_rows(spark: SparkSession, layout: LakehouseLayout, name: str, since: int | None = None) -> DataFrame:
    """A lakehouse table with its published columns; of an append-only one, all rows or those after micro-batch ``since``."""
    if name not in MAINTAINED:
        rows = read_table_rows(spark, layout.table(name), since)
        return rows.select(*QUARANTINE_COLUMNS) if name == "quarantine" else rows
    table = MAINTAINED[name]
    df = read_snapshot(spark, layout.table(name), table.reduce if table.keep_versions else None)
    if name == "first_seen_rides":  # a first row stays as it is, so deliveries are counted when read
        live = table_rows(spark, layout, "stg_rides").where(F.col("source") == SOURCE_LIVE)
        return df.drop("deliveries").join(live.groupBy("ride_id").agg(F.count("*").alias("deliveries")), "ride_id")
    if name == "fact_rides_keyed":
        # The revision a ride saw never changes, but a late ride may split the version that holds it.
        versions = table_rows(spark, layout, "dim_location_history")
        return with_city_version(df, versions, F.col("revised_at"))
    if name == "passengers_latest":
        return df.select("passenger_id", *PASSENGER_ATTRIBUTES, F.col("booking_timestamp").alias("last_booking"))
    return df.select(*PUBLISHED.get(name, df.columns))


def run_summary(spark: SparkSession, layout: LakehouseLayout) -> DataFrame:
    """Rows held by each table of a lakehouse after a run."""
    from functools import reduce

    names = [LANDED, "stg_rides", "quarantine", "silver_obt", *GOLD_TABLES]
    parts = [
        table_rows(spark, layout, n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n in names
    ]
    return reduce(DataFrame.unionByName, parts)


def _fresh(spark: SparkSession, root: str, label: str, tables: list[str]) -> tuple[LakehouseLayout, Inputs]:
    layout = LakehouseLayout(new_run_dir(spark, label))
    inputs = Inputs.from_folder(root)
    run_lakehouse(spark, inputs, layout, tables)
    return layout, inputs


def incremental_lakehouse_run(spark: SparkSession, root: str) -> DataFrame:
    """A full triggered run into a new lakehouse; returns each table's row count."""
    layout, _ = _fresh(spark, root, "lakehouse", ["quarantine", *GOLD_TABLES])
    return run_summary(spark, layout)


def land_ride_messages(spark: SparkSession, root: str) -> DataFrame:
    """Land the topic into a new landing table with a streaming run."""
    layout = LakehouseLayout(new_run_dir(spark, "landing"))
    run_landing(spark, Inputs.from_folder(root), layout)
    return table_rows(spark, layout, LANDED)


def stage_rides(spark: SparkSession, root: str) -> DataFrame:
    """Staging built by the incremental run (both flows, one writer)."""
    layout, _ = _fresh(spark, root, "staging", [])
    return table_rows(spark, layout, "stg_rides")


def _gold(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        layout, _ = _fresh(spark, root, name, [name])
        return table_rows(spark, layout, name)

    job.__name__ = name
    job.__doc__ = f"The {name} table maintained by an incremental run over the wide table stream."
    return job


def payload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Bad messages set aside by an incremental run (they stay in staging too)."""
    layout, _ = _fresh(spark, root, "quarantine", ["quarantine"])
    return table_rows(spark, layout, "quarantine")


dim_passengers = _gold("dim_passengers")
dim_drivers = _gold("dim_drivers")
dim_payments = _gold("dim_payments")
dim_booking = _gold("dim_booking")
fact_rides = _gold("fact_rides")
dim_location = _gold("dim_location")
ride_current_state = _gold("ride_current_state")
passengers_latest = _gold("passengers_latest")
passenger_contact_history = _gold("passenger_contact_history")
driver_rating_history = _gold("driver_rating_history")
first_seen_rides = _gold("first_seen_rides")

LAND_RIDE_MESSAGES_SQL = """
SELECT "key", value, topic, "partition", "offset", "timestamp", timestampType, decode(value) AS rides FROM ride_messages
"""
