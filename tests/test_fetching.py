"""Tests for authority lookups. All responses are stubbed, so no network requests are made."""

import io
from datetime import datetime
from email import message_from_string
from urllib.error import HTTPError, URLError
from urllib.request import BaseHandler
from urllib.response import addinfourl

import pytest

from tests.support import (
    assert_same_rows,
    to_multiset,
    create_df,
    make_sheet_row,
    write_tables,
)
from tidecheck.plans.authorities.fetching import (
    fetch_authority_answers,
    fetch_unresolved,
    read_fetched_names,
)
from tidecheck.plans.validation.stage import validate_logsheets
from tidecheck.sources.authority_client import (
    AuthorityResponse,
    HttpClient,
    build_no_redirect_opener,
)
from tidecheck.sources.editions import get_current_edition
from tidecheck.sources.folders import Folder


def make_http_error(status):
    return HTTPError("", status, "refused", {}, None)


@pytest.mark.parametrize(
    ("outcomes", "status", "requests"),
    [
        (["é"], 200, 1),
        ([make_http_error(404)], 404, 1),
        ([make_http_error(503), TimeoutError(), "é"], 200, 3),
        ([URLError("unreachable")] * 4, None, 3),
    ],
)
def test_only_transient_failures_are_retried(outcomes, status, requests):
    requested_urls = []

    def open_url(request, timeout):
        outcome = outcomes[len(requested_urls)]
        requested_urls.append(request.full_url)
        if isinstance(outcome, Exception):
            raise outcome
        return addinfourl(io.BytesIO(outcome.encode()), {}, request.full_url, 200)

    endpoints = {"person": "https://registry.example.org/{id}"}
    response = HttpClient(endpoints, pause_seconds=0, open_url=open_url)(
        "person", "a/../b c"
    )
    assert requested_urls == ["https://registry.example.org/a%2F..%2Fb%20c"] * requests
    assert response.status == status
    assert response.body == "é" if status == 200 else response.error


def test_unresolved_ids_are_fetched_once_and_only_failures_are_refetched(
    spark, tmp_path
):
    request_count = spark.sparkContext.accumulator(0)
    page = "<title>(Alga)</title>"

    def fake_client(authority, lookup_id):
        request_count.add(1)
        return (
            AuthorityResponse(200, page)
            if lookup_id == "new"
            else AuthorityResponse(503, error="busy")
        )

    indexed_tax_ids = enumerate(["known", "new", " new", "failing", "failing", None])
    data_dir = write_tables(
        tmp_path / "data",
        sampling_rows=[
            make_sheet_row(n, tax_id=tax_id, scientific_name="Alga")
            for n, tax_id in indexed_tax_ids
        ],
        taxon_pages=[
            ("known", datetime(2025, 1, 1), page),
            ("new", datetime(2025, 1, 1), None),
        ],
    )

    def fetch():
        responses_df = fetch_authority_answers(
            spark, data_dir, tmp_path / "out", fake_client
        )
        return to_multiset(responses_df.select("lookup_id", "outcome", "name"))

    assert_same_rows(
        fetch(), [("new", "resolved", "Alga"), ("failing", "refused", None)]
    )
    assert_same_rows(fetch(), [("failing", "refused", None)])
    assert request_count.value == 3
    failures_df = get_current_edition(
        spark, tmp_path / "out", "fetch_authority_answers"
    ).read("failures")
    assert_same_rows(
        to_multiset(failures_df.select("lookup_id", "error")), [("failing", "busy")]
    )
    names_df = read_fetched_names(spark, data_dir, tmp_path / "out").select(
        "lookup_id", "name"
    )
    assert_same_rows(
        to_multiset(names_df), [("known", "Alga"), ("new", "Alga"), ("failing", None)]
    )


def test_unreachable_authority_errors_are_logged_per_batch(spark, tmp_path):
    client = HttpClient({"taxon": f"file://{tmp_path}/absent/{{id}}"}, pause_seconds=0)
    keys_df = create_df(
        spark,
        [("taxon", str(n)) for n in range(9)],
        "authority string, lookup_id string",
    )
    folder = Folder(spark, str(tmp_path))
    responses = fetch_unresolved(
        keys_df, folder, client, connections=2, ids_per_task=2
    ).collect()
    assert sorted(row.lookup_id for row in responses) == list("012345678")
    assert all(row.status is None and "URLError" in row.error for row in responses)
    assert len((folder / "answers").children()) == 3


def test_redirect_is_recorded_but_not_followed():
    requested_urls = []

    class FakeRegistryHandler(BaseHandler):
        def default_open(self, request):
            requested_urls.append(request.full_url)
            headers = message_from_string(
                "Location: https://registry.example.org/v3/new"
            )
            redirect = addinfourl(io.BytesIO(), headers, request.full_url, 301)
            redirect.msg = "Moved Permanently"
            return redirect

    endpoints = {"person": "https://registry.example.org/v3/{id}"}
    response = HttpClient(
        endpoints,
        pause_seconds=0,
        open_url=build_no_redirect_opener(FakeRegistryHandler).open,
    )("person", "old")
    assert (response.status, response.body, response.moved_to) == (301, None, "new")
    assert requested_urls == ["https://registry.example.org/v3/old"]


def test_fetched_name_is_used_in_next_validation(spark, tmp_path):
    def open_url(request, timeout):
        return addinfourl(
            io.BytesIO(b"<title>Taxon (Alga)</title>"), {}, request.full_url, 200
        )

    rows = [make_sheet_row(1, tax_id="7", scientific_name="Kelp")]
    data_dir = write_tables(tmp_path / "data", sampling_rows=rows)
    output_dir = tmp_path / "out"

    def get_name_diagnoses():
        findings_df = validate_logsheets(spark, data_dir, output_dir).filter(
            "value = 'Kelp'"
        )
        return [row.extended_diagnosis for row in findings_df.collect()]

    assert get_name_diagnoses() == []
    fetch_authority_answers(
        spark, data_dir, output_dir, HttpClient(pause_seconds=0, open_url=open_url)
    )
    assert get_name_diagnoses() == ["scientific_name should be Alga"]
