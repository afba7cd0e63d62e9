"""Run one job from the command line and write its result.

    python -m fareway.cli JOB INPUT_FOLDER OUTPUT_PATH [--format parquet]
    python -m fareway.cli incremental_lakehouse_run INPUT_FOLDER OUTPUT_PATH --lakehouse FOLDER
    python -m fareway.cli rebuild_derived_tables INPUT_FOLDER OUTPUT_PATH --lakehouse FOLDER
    python -m fareway.cli compact_stored_tables INPUT_FOLDER OUTPUT_PATH --lakehouse FOLDER
    python -m fareway.cli replay_quarantined_messages INPUT_FOLDER OUTPUT_PATH --lakehouse FOLDER

``INPUT_FOLDER`` holds one Parquet table per input name.  Jobs that keep
tables or stream progress write them below ``spark.checkpoint.dir``.  With
``--lakehouse``, the incremental run keeps its tables in that folder and a
later run goes on from there; the other jobs rebuild or compact those tables, or
repair and replay the messages quarantined there.  ``--topic-options`` names a JSON file with the settings of a broker
subscription, to land messages from there instead of from the input folder.
"""

from __future__ import annotations

import argparse
import json
from dataclasses import replace

from pyspark.sql import SparkSession

from fareway.jobs import JOBS
from fareway.streaming.lakehouse import Inputs, open_lakehouse, run_lakehouse, run_summary
from fareway.streaming.maintenance import compact_tables, rebuild_derived
from fareway.streaming.replay import replay_quarantine
from fareway.streaming.sources import kafka_options


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input_folder")
    parser.add_argument("output_path")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--lakehouse", help="folder of a lakehouse to start or continue")
    parser.add_argument("--topic-options", help="JSON file with the arguments of kafka_options")
    args = parser.parse_args(argv)
    stored = ["incremental_lakehouse_run", "rebuild_derived_tables", "compact_stored_tables", "replay_quarantined_messages"]
    if args.lakehouse and args.job not in stored:
        parser.error(f"--lakehouse goes with {', '.join(stored)}")
    if args.topic_options and not args.lakehouse:
        parser.error("--topic-options goes with --lakehouse")
    spark = SparkSession.builder.appName(f"fareway-{args.job}").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if args.lakehouse:
        layout, inputs = open_lakehouse(spark, args.lakehouse), Inputs.from_folder(args.input_folder)
        if args.topic_options:
            with open(args.topic_options, encoding="utf-8") as file:
                inputs = replace(inputs, topic_format="kafka", topic_options=kafka_options(**json.load(file)))
        if args.job == "rebuild_derived_tables":
            _, result = rebuild_derived(spark, inputs, layout)
        elif args.job == "compact_stored_tables":
            result = compact_tables(spark, layout)
        elif args.job == "replay_quarantined_messages":
            result = replay_quarantine(spark, inputs, layout)
        else:
            run_lakehouse(spark, inputs, layout)
            result = run_summary(spark, layout)
    else:
        result = JOBS[args.job](spark, args.input_folder)
    result.write.mode("overwrite").format(args.format).save(args.output_path)


if __name__ == "__main__":
    main()
