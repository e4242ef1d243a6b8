"""Executor-side lookup client: rate limiting, retries and the HTTP transport.

This module is serialized with the tasks, so it must not import anything else from the package.
"""

from __future__ import annotations

import json
import logging
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

import pyarrow as pa

log = logging.getLogger(__name__)

# Unlike a plus sign in a title, this one separates two search terms and is not URL-encoded.
_AUTHOR_TERM = "+inauthor:"

REPLY_SCHEMA = pa.schema(
    {
        "request": pa.string(),
        "attempts": pa.int32(),
        "answered": pa.bool_(),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)


@dataclass(frozen=True)
class RequestPolicy:
    """Rate limit, retry and timeout settings for a service.

    ``requests_per_second`` applies to the whole job and is shared among ``connections`` tasks;
    None disables both limits. A job that uses a cache saves it about every ``save_every`` lookups.
    """

    attempts: int = 3
    requests_per_second: float | None = 5.0
    connections: int = 4
    timeout_seconds: float = 10.0
    wait_after_timeout: float = 2.0
    save_every: int = 1_000

    def __post_init__(self) -> None:
        rate = 1 if self.requests_per_second is None else self.requests_per_second
        if (
            min(
                self.attempts,
                self.connections,
                self.save_every,
                self.timeout_seconds,
                rate,
            )
            <= 0
        ):
            raise ValueError(
                "attempts, rate, connections, timeout and save_every must be positive"
            )


class Response(NamedTuple):
    """The result of one attempt. Both fields are None if no response was received."""

    http_status: int | None = None
    body: str | None = None

    @property
    def answered(self) -> bool:
        """Whether the status is 200 and the body is a valid JSON object, even with no results."""
        if self.http_status != 200 or self.body is None:
            return False
        try:
            return isinstance(
                json.loads(self.body, parse_constant=_reject_json_constant), dict
            )
        except (ValueError, RecursionError):
            return False


# Takes a request row, 1-based attempt number and timeout; sends the request or raises TimeoutError.
Transport = Callable[[Mapping[str, Any], int, float], Response]


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


class RateLimitedConnection:
    """A per-task service connection, throttled to its share of the job's request rate."""

    def __init__(self, transport: Transport, policy: RequestPolicy) -> None:
        self._transport = transport
        self._policy = policy
        rate = policy.requests_per_second
        self._interval = policy.connections / rate if rate else 0.0
        self._next_turn = time.monotonic()

    def ask(self, row: Mapping[str, Any]) -> dict[str, Any]:
        """Send a request with retries. Failures are recorded in the result rather than raised."""
        for attempt in range(1, self._policy.attempts + 1):
            response = self._attempt(row, attempt)
            if answered := response.answered:
                break
        metadata = {
            "request": row["request"],
            "attempts": attempt,
            "answered": answered,
        }
        return {**metadata, **response._asdict()}

    def _attempt(self, row: Mapping[str, Any], attempt: int) -> Response:
        if (wait_seconds := self._next_turn - time.monotonic()) > 0:
            time.sleep(wait_seconds)
        self._next_turn = time.monotonic() + self._interval
        try:
            return self._transport(row, attempt, self._policy.timeout_seconds)
        except TimeoutError:
            if attempt < self._policy.attempts and self._policy.wait_after_timeout:
                time.sleep(self._policy.wait_after_timeout)
        except Exception as error:
            log.warning("request %r failed: %r", row["request"], error)
        return Response()


def ask_all(
    transport: Transport, policy: RequestPolicy, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Send one partition's requests and yield the final responses for each batch."""
    connection = RateLimitedConnection(transport, policy)
    for batch in batches:
        responses = [connection.ask(row) for row in batch.to_pylist()]
        yield pa.RecordBatch.from_pylist(responses, REPLY_SCHEMA)


def send_over_http(
    url: str, row: Mapping[str, Any], attempt: int, timeout: float
) -> Response:
    """GET ``url`` with the URL-encoded request in place of ``{request}``."""
    terms = [
        urllib.parse.quote(term, safe=":")
        for term in row["request"].split(_AUTHOR_TERM)
    ]
    request_url = url.replace("{request}", _AUTHOR_TERM.join(terms))
    try:
        with urllib.request.urlopen(request_url, timeout=timeout) as response:
            return Response(response.status, response.read().decode(errors="replace"))
    except urllib.error.HTTPError as error:
        return Response(error.code, error.read().decode(errors="replace"))
    except urllib.error.URLError as error:
        if isinstance(error.reason, TimeoutError):
            raise TimeoutError(str(error)) from error
        raise
