"""Asking the authorities over HTTP, from the executors."""

import sys
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote, unquote, urlsplit
from urllib.request import HTTPRedirectHandler, Request, build_opener

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# The public addresses of the taxonomy browser and of the person registry, by authority.
PUBLIC_ENDPOINTS = {
    "taxon": "https://www.ncbi.nlm.nih.gov/Taxonomy/Browser/wwwtax.cgi?id={id}",
    "person": "https://pub.orcid.org/v3.0/{id}",
}

RESPONSE_SCHEMA = (
    "authority string, lookup_id string, fetched_at timestamp_ntz, "
    "status int, body string, error string, moved_to string"
)

_RETRYABLE_STATUSES = (None, 429, 500, 502, 503, 504)

# Send this module's code along with the tasks, so that executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class AuthorityResponse(NamedTuple):
    """What came back. Without any response, ``status`` is null and ``error`` says why.

    ``moved_to`` is the id that replaces this one, according to a permanent redirect.
    """

    status: int | None
    body: str | None = None
    error: str | None = None
    moved_to: str | None = None


Client = Callable[[str, str], AuthorityResponse]
"""Asks an authority about an id."""


class _NoRedirectHandler(HTTPRedirectHandler):
    """Following a redirect would store another record's name under the id that was asked for."""

    def redirect_request(self, *_) -> None:
        return None


def build_no_redirect_opener(*handlers):
    """A ``urllib`` opener that reports a redirect as an error instead of following it."""
    return build_opener(_NoRedirectHandler, *handlers)


def _open_without_redirects(request: Request, timeout: float):
    return build_no_redirect_opener().open(request, timeout=timeout)


def _parse_redirect_id(refusal: HTTPError) -> str | None:
    """The id at the end of the address to which a permanent redirect leads."""
    if refusal.code not in (301, 308):
        return None
    address = urlsplit(refusal.headers.get("Location", ""))
    last = (
        address.query.rpartition("=")[2] or address.path.rstrip("/").rpartition("/")[2]
    )
    return unquote(last) or None


@dataclass(frozen=True)
class HttpClient:
    """A ``Client`` that pauses before each request, and twice as long before each retry."""

    endpoints: Mapping[str, str] = field(default_factory=PUBLIC_ENDPOINTS.copy)
    pause_seconds: float = 1.5
    timeout_seconds: float = 20
    attempts: int = 3
    open_url: Callable = field(default_factory=lambda: _open_without_redirects)

    def __call__(self, authority: str, lookup_id: str) -> AuthorityResponse:
        url = self.endpoints[authority].format(id=quote(lookup_id, safe=""))
        for attempt in range(self.attempts):
            time.sleep(self.pause_seconds * 2**attempt)
            answer = self._get(url)
            if answer.status not in _RETRYABLE_STATUSES:
                break
        return answer

    def _get(self, url: str) -> AuthorityResponse:
        request = Request(url, headers={"Accept": "application/json, text/html;q=0.9"})
        try:
            with self.open_url(request, timeout=self.timeout_seconds) as response:
                return AuthorityResponse(
                    response.status, response.read().decode("utf-8", "replace")
                )
        except HTTPError as refusal:
            return AuthorityResponse(
                refusal.code, error=str(refusal), moved_to=_parse_redirect_id(refusal)
            )
        except (OSError, HTTPException) as failure:
            return AuthorityResponse(None, error=repr(failure))


def query_authorities(keys: DataFrame, client: Client, connections: int) -> DataFrame:
    """Ask about each ``authority`` and ``lookup_id``, in at most ``connections`` tasks at a time.

    Every evaluation of the result asks again, so store it before using it.
    """

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            answers = [
                (*key, datetime.now(UTC).replace(tzinfo=None), *client(*key))
                for key in batch.itertuples(index=False)
            ]
            yield pd.DataFrame(
                answers,
                columns=[*batch.columns, "fetched_at", *AuthorityResponse._fields],
            )

    wanted = keys.select("authority", "lookup_id").repartition(connections, "lookup_id")
    return wanted.mapInPandas(ask, RESPONSE_SCHEMA)
