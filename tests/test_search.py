"""Tests for search response processing. Response bodies are synthetic, and many are deliberately malformed."""

from marketsignals.operators import archive, search
from marketsignals.settings import Period
from tests.builders import api_row, make_response_body, make_search_doc, make_response
from tests.support import make_df, moment, values

GOOD = make_response_body([make_search_doc("u")])


def test_type_mismatch_nulls_only_the_affected_field(spark):
    docs = [
        None,
        7,
        {"headline": "flat", "snippet": 5, "web_url": "u"},
        make_search_doc("v", "café", desk={}, Snippet="other key"),
    ]
    responses_df = make_df(
        spark, "api_responses", [make_response(1, 0, make_response_body(docs))]
    )
    flattened_df = search.flatten_search_json(search.parse_responses(responses_df))
    assert values(
        flattened_df, "item_no", "headline", "snippet", "web_url", "desk"
    ) == [
        (0, None, None, None, None),
        (1, None, None, None, None),
        (2, None, None, "u", None),
        (3, "café", None, "v", None),
    ]


def test_responses_are_classified_by_status_and_body(spark):
    cases = [
        (GOOD, 200, "ok"),
        (GOOD, 429, "rate_limited"),
        (GOOD, 503, "failed"),
        *(
            (body, 200, "malformed")
            for body in (None, "", "<html>", GOOD[:-1], GOOD + " junk", GOOD + "}")
        ),
        *((make_response_body(docs), 200, "malformed") for docs in ({}, "[1]", 3)),
        *(
            (body, 200, "exhausted")
            for body in (
                make_response_body([]),
                make_response_body(None),
                "{}",
                "null",
                "[]",
                '{"response": 1}',
            )
        ),
    ]
    rows = [
        make_response(i, 0, body, status) for i, (body, status, _) in enumerate(cases)
    ]
    parsed_df = search.parse_responses(make_df(spark, "api_responses", rows))
    assert values(parsed_df, "response_id", "verdict") == [
        (i, case[2]) for i, case in enumerate(cases)
    ]


def test_pagination_stops_at_first_page_whose_latest_attempt_is_not_ok(spark):
    attempts_by_query = {
        1: [
            (0, GOOD, 429),
            (0, GOOD, 200),
            (1, make_response_body([]), 200),
            (2, GOOD, 200),
        ],
        2: [(0, GOOD, 200), (2, GOOD, 200)],
        3: [(0, GOOD, 200), (1, GOOD, 200), (1, None, 429)],
        4: [(page_no, GOOD, 200) for page_no in range(-1, 12)],
        5: [(10, GOOD, 200)],
    }
    attempts = [
        (query_id, *attempt)
        for query_id, query_attempts in attempts_by_query.items()
        for attempt in query_attempts
    ]
    rows = [
        make_response(i, page_no, body, status, query_id)
        for i, (query_id, page_no, body, status) in enumerate(attempts)
    ]
    responses_df = make_df(spark, "api_responses", rows)
    assert values(
        search.summarize_pagination_stops(responses_df),
        "query_id",
        "good_pages",
        "docs_received",
        "stop_reason",
    ) == [
        (1, 1, 1, "exhausted"),
        (2, 1, 1, "absent"),
        (3, 1, 1, "rate_limited"),
        (4, 10, 10, "page_limit"),
        (5, 0, 0, "absent"),
    ]

    queries_df = make_df(
        spark,
        "search_queries",
        [(query_id, "A", "acme") for query_id in (1, 2, 3, 4, 6)],
    )
    unfinished_df = search.find_unfinished_searches(
        queries_df, responses_df, Period.parse("2023-01-01/2023-02-01")
    )
    assert values(
        unfinished_df, "query_id", "next_page", "reason", "earlier_attempts"
    ) == [
        (2, 1, "absent", 0),
        (3, 1, "rate_limited", 2),
        (6, 0, "not_started", 0),
    ]


def test_hits_fall_back_to_metadata_only_when_meta_is_empty(spark):
    meta_values = [{"hits": 5}, {}, None, {"offset": 0}, {"hits": "5"}, {"hits": 5.5}]
    rows = [
        make_response(
            i, 0, make_response_body([], meta=meta, metadata={"hits": 3}), query_id=i
        )
        for i, meta in enumerate(meta_values)
    ]
    coverage_df = search.compute_search_coverage(make_df(spark, "api_responses", rows))
    assert [hits for _, hits in values(coverage_df, "query_id", "hits")] == [
        5,
        3,
        3,
        None,
        None,
        None,
    ]


def test_deduplication_keeps_valid_duplicate_of_invalid_document(spark):
    responses = [
        make_response(
            1,
            0,
            make_response_body(
                [
                    make_search_doc("u", headline=None),
                    make_search_doc("v", headline=""),
                    make_search_doc("w", time="soon"),
                ]
            ),
        ),
        make_response(
            2,
            0,
            make_response_body(
                [
                    make_search_doc("u", time="2021-01-02T23:04:05-0500"),
                    make_search_doc("v"),
                ]
            ),
            query_id=2,
        ),
        make_response(3, 0, make_response_body([make_search_doc("x")]), query_id=99),
    ]
    queries_df = make_df(
        spark, "search_queries", [(1, "A", "first"), (2, "A", "second")]
    )
    cleaned_df = search.clean_api_articles(
        search.extract_reachable_docs(
            make_df(spark, "api_responses", responses), queries_df
        )
    )
    assert values(cleaned_df, "web_url", "query_text", "headline", "pub_date") == [
        ("u", "second", "Acme news", moment("2021-01-03 04:04:05")),
        ("v", "first", "", moment("2023-01-05 10:00:00")),
    ]


def test_archive_search_paginates_matches_oldest_first(spark):
    facets = {"type_of_material": "News", "desk": "Business"}
    rows = [
        *(
            api_row(seq, "u", "ADA VOLES agree", f"2023-03-{9 - seq:02}", **facets)
            for seq in range(5)
        ),
        api_row(5, "u", "Ada", "2023-03-01", snippet="Vole", **facets),
        api_row(
            6, "u", "Ada Vole", "2023-03-01", type_of_material="News", desk="business"
        ),
        api_row(
            7, None, None, "2023-03-31T23:30:00-0100", snippet="by ada vole", **facets
        ),
    ]
    queries_df = make_df(
        spark, "search_queries", [(1, "A", '"Ada Vole"'), (2, "A", '""')]
    )
    matches_df = archive.search_archive(
        make_df(spark, "api_feed", rows), queries_df, page_size=2, max_pages=2
    )
    assert values(matches_df, "month_bucket", "match_no", "page_no", "ingest_seq") == [
        ("2023-03", 1, 0, 4),
        ("2023-03", 2, 0, 3),
        ("2023-03", 3, 1, 2),
        ("2023-03", 4, 1, 1),
        ("2023-04", 1, 0, 7),
    ]
