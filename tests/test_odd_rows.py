"""Jobs over the small tables with nulls, repeated rows and repeated keys."""

import pytest

from kelpie.plans import enrichment, keyed, messages, records, weblog, words
from tests.conftest import assert_same_bag, duck, rows

CASES = [
    (weblog.page_view_report, weblog.PAGE_VIEWS_SQL),
    (weblog.visitor_report, weblog.DISTINCT_VISITORS_SQL),
    (weblog.log_line_quarantine, weblog.MALFORMED_ACCESS_LINES_SQL),
    (keyed.cogroup_keys, keyed.COGROUPED_KEYS_SQL),
    (keyed.listed_key_filter, keyed.LISTED_KEYS_SQL),
    (keyed.count_value_sum, keyed.VALUE_TOTAL_SQL),
    (enrichment.dictionary_load, enrichment.DICTIONARY_SQL),
    (enrichment.join_audit, enrichment.JOIN_AUDIT_SQL),
    (enrichment.country_enrichment, enrichment.ENRICHED_FACTS_SQL),
    (enrichment.blank_field_rows, enrichment.BLANK_COUNTRY_SQL),
    (records.parse_records, records.PARSED_RECORDS_SQL),
    (records.parse_app_json, records.PARSED_JSON_SQL),
    (records.app_json_country_report, records.JSON_COUNTRY_REPORT_SQL),
    (records.word_pairs_report, records.WORD_PAIRS_SQL),
    (words.sorted_word_count, words.SORTED_WORD_COUNTS_SQL),
    (words.secondary_sort_report, words.SECONDARY_SORT_SQL),
    (words.secondary_sort_loose_report, words.SECONDARY_SORT_LOOSE_SQL),
    (messages.consumer_lag, messages.CONSUMER_LAG_SQL),
    (messages.reconcile_offsets, messages.RECONCILED_OFFSETS_SQL),
    (messages.consume_typed_records, messages.TYPED_RECORDS_SQL),
    (messages.typed_record_parity_counts, messages.PARITY_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd_dir, job, sql):
    assert_same_bag(rows(job(spark, odd_dir)), duck(odd_dir, sql))
