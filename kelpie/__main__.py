"""Command line: run a named batch job over a data folder.

    python -m kelpie list
    python -m kelpie run page_view_report --data /data/tables --output /data/out/pv
    python -m kelpie run visitor_report --data /data/tables --show 50
    python -m kelpie stream word-counts --source /in/lines --output /out/wc --checkpoint /chk/wc --mode update
    python -m kelpie stream consume --source /in/log --saved /data/saved_offsets.parquet \
        --group grp_report --topic words --policy reconciled \
        --output /out/msgs --ledger /out/ledger --checkpoint /chk/consume

A job with an ``output`` parameter writes there (replacing earlier output);
otherwise, or with ``--show``, the first rows are printed.  Spark settings
come from ``spark-submit``/``--conf`` as usual; ``--master`` is for local
runs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from kelpie.plans import catalogue, enrichment, journeys, keyed, messages, records, traffic, usage, visits, weblog, words

JOBS = {
    "app_traffic": weblog.app_traffic_report,
    "parse_access_log": weblog.parse_access_log,
    "log_line_quarantine": weblog.log_line_quarantine,
    "page_view_report": weblog.page_view_report,
    "visitor_report": weblog.visitor_report,
    "approx_distinct_visitors": weblog.approx_distinct_visitors,
    "page_view_preview": weblog.page_view_preview,
    "visitor_days": weblog.visitor_days,
    "page_views_by_status": weblog.page_views_by_status,
    "visitor_sessions": visits.visitor_sessions,
    "visitor_retention": visits.visitor_retention,
    "overlapping_visits": visits.overlapping_visits,
    "traffic_subtotals": traffic.traffic_subtotals,
    "response_size_percentiles": traffic.response_size_percentiles,
    "frequent_pages": traffic.frequent_pages,
    "app_feed_difference": records.app_feed_difference,
    "fill_missing_countries": enrichment.fill_missing_countries,
    "packages_used_together": usage.packages_used_together,
    "purchase_path": journeys.purchase_path,
    "json_field_catalogue": catalogue.json_field_catalogue,
    "device_profiles": enrichment.device_profiles,
    "top_packages_by_country": records.top_packages_by_country,
    "consumer_lag_history": messages.consumer_lag_history,
    "small_value_filter": keyed.small_value_filter,
    "count_value_sum": keyed.count_value_sum,
    "listed_key_filter": keyed.listed_key_filter,
    "partition_map_increment": keyed.partition_map_increment,
    "cogroup_keys": keyed.cogroup_keys,
    "dictionary_load": enrichment.dictionary_load,
    "fact_country_normalized": enrichment.fact_country_normalized,
    "join_audit": enrichment.join_audit,
    "enrichment_audit_by_category": enrichment.enrichment_audit_by_category,
    "enriched_country_counts": enrichment.enriched_country_counts,
    "country_enrichment": enrichment.country_enrichment,
    "blank_field_rows": enrichment.blank_field_rows,
    "parse_records": records.parse_records,
    "app_records_country_counts": records.app_records_country_counts,
    "app_records_as_json": records.app_records_as_json,
    "parse_app_json": records.parse_app_json,
    "app_json_country_report": records.app_json_country_report,
    "word_pairs_report": records.word_pairs_report,
    "app_records_by_country_name": records.app_records_by_country_name,
    "word_count_text": words.word_count_text,
    "sorted_word_count": words.sorted_word_count,
    "sorted_routed_word_count": words.sorted_routed_word_count,
    "routed_partition_profile": words.routed_partition_profile,
    "cached_token_count": words.cached_token_count,
    "secondary_sort_report": words.secondary_sort_report,
    "secondary_sort_loose_report": words.secondary_sort_loose_report,
    "partition_offset_summary": messages.partition_offset_summary,
    "consumer_lag": messages.consumer_lag,
    "reconcile_offsets": messages.reconcile_offsets,
    "consume_typed_records": messages.consume_typed_records,
    "typed_record_parity_counts": messages.typed_record_parity_counts,
    "republish_typed_records": messages.republish_typed_records,
    "assigned_partitions_read": messages.assigned_partitions_read,
    "publish_word_messages": messages.publish_word_messages,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="kelpie")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--data", required=True, help="folder holding <name>.parquet tables")
    run.add_argument("--output", help="output folder, for jobs that write one")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--master", help="Spark master for local runs, e.g. local[8]")
    stream = sub.add_parser("stream", help="run a streaming job over a folder of arriving files")
    stream.add_argument("job", choices=[
        "word-counts", "page-views", "visitors", "visitor-estimates", "consume", "next-events", "silent-users"])
    stream.add_argument("--source", required=True, help="folder of arriving Parquet files")
    stream.add_argument("--output", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--mode", choices=["per-batch", "complete", "update"], default="update")
    stream.add_argument("--continuous", action="store_true", help="keep running with a 5-second trigger")
    stream.add_argument("--saved", help="saved positions table, for consume (default: the group's own ledger)")
    stream.add_argument("--group", default="kelpie")
    stream.add_argument("--topic", default="words")
    stream.add_argument("--policy", choices=["earliest", "saved", "reconciled", "checked"], default="earliest")
    stream.add_argument("--ledger", help="offset ledger folder, for consume")
    stream.add_argument("--files-per-batch", type=int, help="bound the files each batch of a running count writes")
    stream.add_argument("--master", help="Spark master for local runs")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (inspect.getdoc(JOBS[name]) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0

    from kelpie.session import build_session

    spark = build_session(master=args.master)
    if args.command == "stream":
        _stream(spark, args)
        return 0
    from kelpie.report import JobReport

    fn = JOBS[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.output:
        if "output" not in params:
            parser.error(f"{args.job} writes no output")
        kwargs["output"] = args.output
    report = JobReport() if "report" in params else None
    if report is not None:
        kwargs["report"] = report
    result = fn(spark, args.data, **kwargs)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)
    elif report is not None and not report.observations:
        result.count()
    if report is not None:
        _print_report(report)
    return 0


def _print_report(report) -> None:
    """Side counts of a job: observed metrics, and the row count of each side table."""
    for name, obs in report.observations.items():
        print(f"{name}: " + ", ".join(f"{k}={v}" for k, v in sorted(obs.get.items())))
    for name, frame in report.frames.items():
        head = frame.limit(2).collect()
        if len(head) == 1 and len(frame.columns) <= 3:
            print(f"{name}: " + ", ".join(f"{k}={v}" for k, v in head[0].asDict().items()))
        else:
            print(f"{name}: {frame.count()} rows")


def _stream(spark, args) -> None:
    from pyspark.sql import functions as F

    from kelpie.operators import offsets
    from kelpie.sources.messages import stream_message_log
    from kelpie.streaming import consumer as cons
    from kelpie.streaming import counts
    from kelpie.streaming import journeys as follow

    once = not args.continuous
    if args.job == "consume":
        log_stream = stream_message_log(spark, args.source).where(F.col("topic") == args.topic)
        ledger = cons.OffsetLedger(args.ledger, args.group) if args.ledger else None
        starts = None
        if args.policy != "earliest":
            if not args.saved and not ledger:
                raise SystemExit("--saved or --ledger is needed with --policy " + args.policy)
            log = spark.read.parquet(args.source).where(F.col("topic") == args.topic)
            saved = spark.read.parquet(args.saved) if args.saved else ledger.positions(spark)
            pick = {"saved": offsets.resume_starts, "reconciled": offsets.reconciled_starts,
                    "checked": offsets.checked_starts}[args.policy]
            starts = pick(offsets.partition_summary(log), saved, args.group, args.topic)
            starts = starts.select("topic", "part_id", "start_offset")
        consumer = cons.Consumer([cons.message_output(args.output)], ledger=ledger, on_ranges=cons.print_ranges)
        query = cons.consume(log_stream, consumer, args.checkpoint, starts, available_now=once,
                             continues=[args.output, *([ledger.path] if ledger else [])])
    elif args.job in ("next-events", "silent-users"):
        events = counts.line_stream(spark, args.source, schema=follow.EVENT_SCHEMA)
        job = follow.next_events_after_errors if args.job == "next-events" else follow.silences
        query = job(events, args.output, args.checkpoint, available_now=once)
    else:
        lines = counts.line_stream(spark, args.source)
        if args.job == "word-counts" and args.mode == "per-batch":
            query = counts.per_batch_word_counts(lines, args.output, args.checkpoint, available_now=once)
        elif args.job == "word-counts":
            query = counts.running_word_counts(lines, args.output, args.checkpoint, args.mode, available_now=once,
                                               files_per_batch=args.files_per_batch)
        elif args.job == "visitor-estimates":
            query = counts.running_visitor_estimates(lines, args.output, args.checkpoint, available_now=once)
        elif args.job == "page-views":
            query = counts.running_page_views(lines, args.output, args.checkpoint, available_now=once,
                                              files_per_batch=args.files_per_batch)
        else:
            query = counts.running_distinct_visitors(lines, args.output, args.checkpoint, available_now=once,
                                                     files_per_batch=args.files_per_batch)
    if not once:
        query.awaitTermination()


if __name__ == "__main__":
    sys.exit(main())
