"""Command-line entry points: ``python -m streamlens <job> [options]``.

Each job reads topics (Parquet folders with the record envelope) and writes
to a sink. Streams run until all available input is processed
(``--trigger available``) or continuously.
"""

from __future__ import annotations

import argparse
from datetime import date

from pyspark.sql import SparkSession

from streamlens.schemas import SCHEMA_REGISTRY


def _as_of(text: str | None) -> date:
    return date.fromisoformat(text) if text else date.today()


def _trigger(name: str) -> dict:
    return {"availableNow": True} if name == "available" else {"processingTime": name}


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="streamlens")
    sub = p.add_subparsers(dest="job", required=True)

    a = sub.add_parser("ages-json", help="JSON persons topic -> ages topic")
    a.add_argument("--input", required=True)
    a.add_argument("--output", required=True)
    a.add_argument("--quarantine")
    a.add_argument("--as-of")
    a.add_argument("--zone", default="UTC")
    a.add_argument("--on-error", choices=["null", "fail"], default="null")

    av = sub.add_parser("ages-avro", help="framed Avro persons topic -> ages topic")
    av.add_argument("--input", required=True)
    av.add_argument("--registry", required=True, help="schema registry table (Parquet)")
    av.add_argument("--output", required=True)
    av.add_argument("--quarantine")
    av.add_argument("--as-of")
    av.add_argument("--zone", default="UTC")
    av.add_argument("--on-error", choices=["null", "fail"], default="fail")

    s = sub.add_parser("ages-json-stream", help="restartable JSON ages stream")
    s.add_argument("--input", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--checkpoint", required=True, help="checkpoint root; the job uses <root>/ages_json")
    s.add_argument("--quarantine")
    s.add_argument("--as-of")
    s.add_argument("--zone", default="UTC")
    s.add_argument("--trigger", default="available")

    w = sub.add_parser("window-counts-stream", help="update-mode window counts with lateness")
    w.add_argument("--input", required=True)
    w.add_argument("--output", required=True, help="folder of per-batch updates")
    w.add_argument("--checkpoint", required=True, help="checkpoint root; the job uses <root>/window_counts")
    w.add_argument("--table", help="counts table that every batch is merged into")
    w.add_argument("--size", default="10 seconds")
    w.add_argument("--lateness", default="24 hours")
    w.add_argument("--trigger", default="available")

    lat = sub.add_parser("latency-stream", help="latency monitor over input and output topics")
    lat.add_argument("--input-topic", required=True)
    lat.add_argument("--output-topic", required=True)
    lat.add_argument("--sink", required=True)
    lat.add_argument("--checkpoint", required=True, help="checkpoint root; the job uses <root>/processor_latency")
    lat.add_argument("--trigger", default="available")

    pub = sub.add_parser("publish-persons", help="typed person table -> persons topic")
    pub.add_argument("--source", required=True, help="person table (Parquet)")
    pub.add_argument("--topic", required=True)
    pub.add_argument("--encoding", choices=["json", "avro"], default="json")
    pub.add_argument("--registry")
    pub.add_argument("--schema-id", type=int, default=1)
    pub.add_argument("--quarantine")

    args = p.parse_args(argv)
    spark = SparkSession.builder.appName(f"streamlens-{args.job}").getOrCreate()

    if args.job == "ages-json":
        from streamlens.plans.ages import run_ages_json

        run_ages_json(spark, args.input, args.output, args.quarantine, _as_of(args.as_of), args.zone, args.on_error)
    elif args.job == "ages-avro":
        from streamlens.plans.publish import run_ages_avro

        registry = spark.read.schema(SCHEMA_REGISTRY).parquet(args.registry)
        run_ages_avro(
            spark, args.input, registry, args.output, args.quarantine, _as_of(args.as_of), args.zone, args.on_error
        )
    elif args.job == "ages-json-stream":
        from streamlens.streaming.ages import start_ages_json_stream

        q = start_ages_json_stream(
            spark,
            args.input,
            args.output,
            f"{args.checkpoint.rstrip('/')}/ages_json",
            args.quarantine,
            _as_of(args.as_of),
            args.zone,
            _trigger(args.trigger),
        )
        q.awaitTermination()
    elif args.job == "window-counts-stream":
        from streamlens.streaming.windows import start_window_counts_stream

        q = start_window_counts_stream(
            spark,
            args.input,
            args.output,
            f"{args.checkpoint.rstrip('/')}/window_counts",
            args.size,
            args.lateness,
            _trigger(args.trigger),
            table=args.table,
        )
        q.awaitTermination()
    elif args.job == "latency-stream":
        from streamlens.streaming.latency import start_latency_stream

        q = start_latency_stream(
            spark,
            args.input_topic,
            args.output_topic,
            args.sink,
            f"{args.checkpoint.rstrip('/')}/processor_latency",
            _trigger(args.trigger),
        )
        q.awaitTermination()
    elif args.job == "publish-persons":
        from streamlens.plans.publish import run_publish_persons

        registry = spark.read.schema(SCHEMA_REGISTRY).parquet(args.registry) if args.registry else None
        source = spark.read.parquet(args.source)
        run_publish_persons(spark, source, args.topic, args.encoding, registry, args.schema_id, args.quarantine)


if __name__ == "__main__":
    main()
