"""Tests for retries, rate limiting and the HTTP transport, using a fake clock and no network."""

from __future__ import annotations

import io
import time
import urllib.error
import urllib.request
import urllib.response

import pytest

from shelfmart.sources import client
from shelfmart.sources.client import RateLimitedConnection, Response, RequestPolicy
from shelfmart.sources.services import HttpService, LiveService
from tests.rows import collect_sorted

OK_RESPONSE = Response(200, "{}")
NO_RATE_LIMIT = RequestPolicy(requests_per_second=None)


class FakeClock:
    def __init__(self):
        self.now = 0.0

    def monotonic(self):
        return self.now

    def sleep(self, seconds):
        self.now += seconds


@pytest.fixture
def clock(monkeypatch):
    monkeypatch.setattr(client, "time", FakeClock())
    return client.time


def make_stub_transport(*outcomes):
    def transport(row, attempt, timeout):
        if isinstance(outcomes[attempt - 1], Exception):
            raise outcomes[attempt - 1]
        return outcomes[attempt - 1]

    return transport


@pytest.mark.parametrize(
    ("outcomes", "attempts", "last", "waited"),
    [
        ([OK_RESPONSE], 1, OK_RESPONSE, 0),
        (
            [Response(500, "{}"), Response(200, '{"docs": ['), OK_RESPONSE],
            3,
            OK_RESPONSE,
            0,
        ),
        ([TimeoutError(), OK_RESPONSE], 2, OK_RESPONSE, 2),
        ([TimeoutError()] * 3, 3, Response(), 4),
        (
            [OSError("reset"), ValueError("bug"), Response(429, "slow")],
            3,
            Response(429, "slow"),
            0,
        ),
    ],
)
def test_retries_back_off_only_after_timeout(clock, outcomes, attempts, last, waited):
    result = RateLimitedConnection(make_stub_transport(*outcomes), NO_RATE_LIMIT).ask(
        {"request": "A"}
    )
    expected = {
        "request": "A",
        "attempts": attempts,
        "answered": last is OK_RESPONSE,
        **last._asdict(),
    }
    assert (result, clock.now) == (expected, waited)


@pytest.mark.parametrize(
    "body", [None, "", "[]", "null", "{} {}", "{'a': 1}", '{"a": NaN}']
)
def test_response_body_must_be_single_valid_json_object(body):
    assert not Response(200, body).answered


def test_rate_limit_is_split_across_connections(clock):
    connection = RateLimitedConnection(
        make_stub_transport(OK_RESPONSE),
        RequestPolicy(requests_per_second=8, connections=4),
    )
    for _ in range(11):
        connection.ask({"request": "A"})
    assert clock.now == 5


def test_rejects_invalid_settings():
    with pytest.raises(ValueError):
        RequestPolicy(attempts=0)
    with pytest.raises(ValueError, match="placeholder"):
        HttpService("https://catalog.example/search", NO_RATE_LIMIT)


def test_http_transport_url_encodes_requests_and_classifies_errors(monkeypatch):
    calls = []
    outcomes = [
        urllib.error.URLError(TimeoutError()),
        urllib.error.HTTPError("", 503, "", {}, io.BytesIO(b"later")),
        urllib.response.addinfourl(io.BytesIO(b"{}"), {}, "", 200),
    ]

    def fake_urlopen(url, timeout):
        calls.append((url, timeout))
        return make_stub_transport(*outcomes)(None, len(calls), timeout)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    send = HttpService(
        "https://volumes.example/?q={request}&max=1", NO_RATE_LIMIT
    ).transport
    row = {"request": "intitle:C++ & Me?+inauthor:Bo"}
    with pytest.raises(TimeoutError):
        send(row, 1, 10)
    assert [send(row, 2, 10), send(row, 3, 10)] == [Response(503, "later"), OK_RESPONSE]
    expected_url = (
        "https://volumes.example/?q=intitle:C%2B%2B%20%26%20Me%3F+inauthor:Bo&max=1"
    )
    assert set(calls) == {(expected_url, 10)}


def test_rate_limited_fetch_deduplicates_requests_and_does_not_resend_on_read(
    spark, tmp_path
):
    log_path = str(tmp_path / "journal")

    def transport(row, attempt, timeout):
        with open(log_path, "a") as log_file:
            print(row["request"], time.time(), file=log_file)
        return Response(200, "{}")

    service = LiveService(
        transport, RequestPolicy(requests_per_second=10, connections=2)
    )
    responses = service.fetch(
        spark.range(100).selectExpr("nullif(string(id % 9), '8') AS request")
    )
    assert (
        collect_sorted(responses)
        == collect_sorted(responses)
        == [(str(n), 1, True, 200, "{}") for n in range(8)]
    )
    log_entries = [
        line.split() for line in (tmp_path / "journal").read_text().splitlines()
    ]
    assert sorted(request for request, _ in log_entries) == list("01234567")
    timestamps = [float(timestamp) for _, timestamp in log_entries]
    assert max(timestamps) - min(timestamps) >= 0.59
