"""Command line: run the layers of the racing pipeline on a raw root.

    python -m paddock ingest    --raw RAW --warehouse WH
    python -m paddock transform --warehouse WH
    python -m paddock present   --warehouse WH
    python -m paddock run       --raw RAW --warehouse WH
    python -m paddock stream    --entity laptimes --landing DIR --warehouse WH [--continuous]
    python -m paddock maintain  --warehouse WH [--retain-hours 168]

Reports are saved in full under --output (by default WH/reports), one table
each; `present` takes the thresholds, numbers of top entries and seasons.

--raw-format parquet reads one Parquet table per raw table instead of the
feed's CSV and JSON files. `stream` keeps a processed table current from raw
files landing in a folder: by default it reads what has landed and stops;
with --continuous it keeps running. `maintain` compacts, then cleans up,
every processed and presentation table of the warehouse.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame

from paddock.operators.maintenance import maintain_folder
from paddock.plans import pipeline
from paddock.plans.ingest import RawLayout, ingest_all, table_counts
from paddock.plans.entities import ALL, BY_NAME
from paddock.plans.reports import save_reports, saved_reports
from paddock.streaming.maintained import upsert_stream
from paddock.streaming.sources import raw_stream
from paddock.session import build_session


REPORT_OPTIONS = {"driver_threshold": 50, "team_threshold": 100, "top_drivers": 10, "top_teams": 5,
                  "first_year": 2010, "last_year": 2020}


def print_rows(df: DataFrame) -> None:
    """Every row, tab-separated."""
    print("\t".join(df.columns))
    for row in df.toLocalIterator():
        print("\t".join(str(v) for v in row))


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="paddock")
    parser.add_argument("layer", choices=["ingest", "transform", "present", "run", "stream",
                                          "maintain"])
    parser.add_argument("--retain-hours", type=float, default=168.0)
    parser.add_argument("--entity", default="laptimes")
    parser.add_argument("--landing")
    parser.add_argument("--continuous", action="store_true")
    parser.add_argument("--raw")
    parser.add_argument("--raw-format", default="files", choices=["files", "parquet"])
    parser.add_argument("--warehouse", required=True)
    parser.add_argument("--master")
    parser.add_argument("--shuffle-partitions", type=int)
    parser.add_argument("--output")
    for option, default in REPORT_OPTIONS.items():
        parser.add_argument(f"--{option.replace('_', '-')}", type=int, default=default)
    args = parser.parse_args(argv)
    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)
    wh = args.warehouse.rstrip("/")
    layout = RawLayout(args.raw, args.raw_format) if args.raw else None
    if args.layer == "ingest":
        ingest_all(spark, layout, f"{wh}/processed", f"{wh}/quarantine")
        print_rows(table_counts(spark, [(e.name, f"{wh}/processed/{e.name}") for e in ALL]))
    elif args.layer == "transform":
        print_rows(pipeline.transform_all(spark, f"{wh}/processed", f"{wh}/presentation"))
    elif args.layer in ("present", "run"):
        if args.layer == "run":
            pipeline.run_all_layers(spark, layout, wh)
        options = {name: getattr(args, name) for name in REPORT_OPTIONS}
        frames = pipeline.present_all(spark, f"{wh}/presentation", **options)
        output = args.output or f"{wh}/reports"
        save_reports(frames, output)
        print_rows(saved_reports(spark, output, frames).groupBy("report").count())
        print(f"saved under {output}")
    elif args.layer == "maintain":
        for layer in ("processed", "presentation"):
            print_rows(maintain_folder(spark, f"{wh}/{layer}", args.retain_hours))
    else:
        entity = BY_NAME[args.entity]
        stream = raw_stream(spark, args.landing, entity.raw_format, entity.schema)
        query = upsert_stream(stream, entity, f"{wh}/processed", f"{wh}/quarantine",
                              f"{wh}/checkpoints/{entity.name}",
                              available_now=not args.continuous)
        query.awaitTermination()


if __name__ == "__main__":
    main()
