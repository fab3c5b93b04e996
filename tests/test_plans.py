"""Physical-plan properties that matter at scale."""

import contextlib
import io

from kelpie.plans import enrichment, keyed, weblog, words


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_enrichment_broadcasts_and_prunes(spark, sf_mid):
    plan = _plan(enrichment.country_enrichment(spark, sf_mid))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    facts_scan = [line for line in plan.splitlines() if "app_facts" in line][0]
    assert "ReadSchema: struct<country:string>" in facts_scan


def test_listed_keys_broadcast(spark, sf_mid):
    plan = _plan(keyed.listed_key_filter(spark, sf_mid))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_access_log_filter_in_scan_and_partial_counts(spark, sf_mid):
    plan = _plan(weblog.page_view_report(spark, sf_mid))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "RLIKE" in scan
    assert "partial_count" in plan


def test_visitor_counts_dedupe_before_counting(spark, sf_mid):
    plan = _plan(weblog.visitor_report(spark, sf_mid))
    assert "hashpartitioning(app" in plan and plan.count("HashAggregate") >= 4


def test_sorted_words_have_no_global_window(spark, sf_mid):
    plan = _plan(words.sorted_word_count(spark, sf_mid))
    # The numbered rows are read from the materialised sort without another
    # shuffle; the only single-partition step is the window over the
    # per-partition sizes on the broadcast side.
    head = plan.split("BroadcastExchange")[0]
    assert "Exchange" not in head and "Window" not in head
