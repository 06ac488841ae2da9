"""Command-line entry points, one per job.

    python -m ferry <job> [options]

Paths and connection settings are arguments; nothing is hard-coded.  Streaming
jobs run until stopped (trigger every 5 s, 50 s for the database job) unless
``--bounded`` is given, which processes the input present and exits.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from ferry.session import build_session


def _offsets(text: str) -> dict[int, int]:
    out = {}
    for part in filter(None, text.split(",")):
        p, o = part.split(":")
        out[int(p)] = int(o)
    return out


def _stream_args(p: argparse.ArgumentParser, group: str | None = None) -> None:
    p.add_argument("--source", required=group is None, help="folder of envelope Parquet files of the topic")
    p.add_argument("--glob", default=None, help="file-name filter inside the source folder")
    p.add_argument("--out", required=True, help="output folder")
    p.add_argument("--checkpoint", required=True, help="checkpoint folder (progress and state)")
    p.add_argument("--bounded", action="store_true", help="process the input present, then stop")
    p.add_argument("--echo", action="store_true", help="print each output record")
    if group is not None:
        p.add_argument("--bootstrap-servers", default=None, help="read --topic of this message broker instead of a folder")
        p.add_argument("--topic", default=None)
        p.add_argument("--group-offsets", default=None, help="Parquet table of committed group offsets, for a group start")
        p.add_argument("--group", default=group, help="consumer group id")


def _start_args(p: argparse.ArgumentParser, default: str) -> None:
    p.add_argument("--start", choices=["earliest", "latest", "timestamp", "group"], default=default,
                   help="where the first start begins; a restart goes on from its progress")
    p.add_argument("--at", type=dt.datetime.fromisoformat, default=None, help="time of a timestamp start, with its offset from UTC")


def build_parser() -> argparse.ArgumentParser:
    ap = argparse.ArgumentParser(prog="python -m ferry")
    ap.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    sub = ap.add_subparsers(dest="job", required=True)

    p = sub.add_parser("wordcount", help="batch token count of a text folder, printed")
    p.add_argument("--folder", required=True)
    p.add_argument("--sep", default=":")
    p.add_argument("--pairs", action="store_true", help="print unsummed (token, 1) pairs instead")

    p = sub.add_parser("roster", help="CSV roster lines as a table queried with SQL")
    p.add_argument("--tables", required=True, help="folder holding text_files.parquet (stored files)")
    p.add_argument("--folder", default="roster")
    p.add_argument("--rejects", default=None, help="folder for rejected lines")

    p = sub.add_parser("json-relay", help="relay a JSON field as text to a string topic")
    _stream_args(p)
    p.add_argument("--field", default="k")
    _start_args(p, "latest")
    p.add_argument("--group-offsets", default=None, help="Parquet table of committed group offsets, for a group start")
    p.add_argument("--group", default="json-relay", help="consumer group id, for a group start")

    p = sub.add_parser("broker-json-relay", help="the same relay between two topics of a message broker")
    p.add_argument("--bootstrap-servers", required=True)
    p.add_argument("--source-topic", required=True)
    p.add_argument("--topic", required=True, help="rejected records go to <topic>-rejects")
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--field", default="k")
    p.add_argument("--start", choices=["earliest", "latest"], default="latest")
    p.add_argument("--at", type=dt.datetime.fromisoformat, default=None, help="start at this time instead")
    p.add_argument("--bounded", action="store_true")

    p = sub.add_parser("avro-replay", help="replay an Avro topic from given offsets")
    _stream_args(p, "avro-replay")
    p.add_argument("--offsets", default="0:348", help="partition:offset list, e.g. 0:348,2:10")

    for name, group, help_text in [("hourly-parquet", "tokens-parquet", "tokens to hourly Parquet folders"),
                                   ("rolling-archive", "tokens-archive", "records to a rolling text archive"),
                                   ("sequence-files", "tokens-seqfile", "records to SequenceFiles"),
                                   ("topic-to-database", "tokens-db", "records to a database table")]:
        p = sub.add_parser(name, help=help_text)
        _stream_args(p, group)
        _start_args(p, "group")
        p.add_argument("--prefix", default="prefix")
        p.add_argument("--suffix", default="")
        if name == "hourly-parquet":
            p.add_argument("--pattern", default="yyyyMMddHH", help="folder name made from the record time")
        if name == "topic-to-database":
            p.add_argument("--jdbc-url", default=None)
            p.add_argument("--jdbc-table", default=None)
            p.add_argument("--jdbc-user", default=None)
            p.add_argument("--jdbc-password", default=None)
            p.add_argument("--jdbc-driver", default=None)

    p = sub.add_parser("csv-sql", help="SQL over a CSV topic registered as a table")
    _stream_args(p)
    p.add_argument("--query", default=None)
    p.add_argument("--on-malformed", choices=["fail", "reject"], default="fail")

    p = sub.add_parser("cdc-totals", help="per-ip totals over a change-log stream")
    _stream_args(p)
    return ap


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = build_session(args.master, f"ferry-{args.job}")
    from ferry.plans import streams, wordcount
    from ferry.sinks.console import print_rows
    from ferry.streaming import stateful

    if args.job == "wordcount":
        if args.pairs:
            from ferry.sources.files import read_text_folder
            print_rows(wordcount.token_pairs(read_text_folder(spark, args.folder), args.sep))
        else:
            print_rows(wordcount.count_folder_tokens(spark, args.folder, args.sep))
        return 0
    if args.job == "roster":
        print_rows(wordcount.roster_batch_table(spark, args.tables, args.folder))
        if args.rejects:
            wordcount.roster_rejects(spark, args.tables, args.folder).write.mode("append").parquet(args.rejects)
        return 0

    if args.job == "broker-json-relay":
        q = streams.run_broker_json_relay(
            spark, args.bootstrap_servers, args.source_topic, args.topic, args.checkpoint, args.field,
            None if args.at else args.start, int(args.at.timestamp() * 1000) if args.at else None, args.bounded)
        if not args.bounded:
            q.awaitTermination()
        return 0

    common = dict(file_glob=args.glob, bounded=args.bounded)
    groups = spark.read.parquet(args.group_offsets) if getattr(args, "group_offsets", None) else None
    source, starts = args.source, None
    if getattr(args, "bootstrap_servers", None):
        common = dict(bounded=args.bounded)
        source = streams.broker_stream(
            spark, args.bootstrap_servers, args.topic, getattr(args, "start", "group"), getattr(args, "at", None), groups,
            args.group, "latest" if args.job == "topic-to-database" else "earliest",
            _offsets(args.offsets) if args.job == "avro-replay" else None)
    elif hasattr(args, "start"):
        starts = streams.start_rule(spark, args.source, args.glob, args.start, args.at, groups, args.group,
                                    "latest" if args.job == "topic-to-database" else "earliest")
    if args.job == "json-relay":
        q = streams.run_json_field_relay(spark, args.source, args.out, args.checkpoint, field=args.field,
                                         echo=args.echo, starts=starts, **common)
    elif args.job == "avro-replay":
        q = streams.run_avro_replay(spark, source, args.out, args.checkpoint, groups, offsets=_offsets(args.offsets),
                                    group_id=args.group, echo=args.echo, **common)
    elif args.job == "hourly-parquet":
        q = streams.run_hourly_token_parquet(spark, source, args.out, args.checkpoint, groups, group_id=args.group,
                                             prefix=args.prefix, suffix=args.suffix or ".ext", echo=args.echo,
                                             pattern=args.pattern, starts=starts, **common)
    elif args.job == "rolling-archive":
        q = streams.run_rolling_text_archive(spark, source, args.out, args.checkpoint, groups,
                                             group_id=args.group, prefix=args.prefix, suffix=args.suffix or ".txt",
                                             echo=args.echo, starts=starts, **common)
    elif args.job == "sequence-files":
        q = streams.run_sequence_file_archive(spark, source, args.out, args.checkpoint, groups,
                                              group_id=args.group, prefix=args.prefix, suffix=args.suffix or ".ext",
                                              echo=args.echo, starts=starts, **common)
    elif args.job == "topic-to-database":
        props = {k: v for k, v in {"user": args.jdbc_user, "password": args.jdbc_password,
                                   "driver": args.jdbc_driver}.items() if v}
        q = streams.run_topic_to_database(spark, source, args.out, args.checkpoint, groups, group_id=args.group,
                                          jdbc_url=args.jdbc_url, jdbc_table=args.jdbc_table, jdbc_properties=props,
                                          echo=args.echo, starts=starts, **common)
    elif args.job == "csv-sql":
        q = streams.run_csv_topic_sql(spark, args.source, args.out, args.checkpoint, query=args.query,
                                      on_malformed=args.on_malformed, echo=args.echo, **common)
    elif args.job == "cdc-totals":
        q = stateful.run_changelog_totals(spark, args.source, args.out, args.checkpoint, echo=args.echo, **common)
    else:
        raise SystemExit(f"unknown job {args.job}")
    if not args.bounded:
        q.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
