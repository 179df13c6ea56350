"""One polite HTTP request. Failures come back as values, so a task never dies of them."""

from __future__ import annotations

import gzip
import time
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.request import Request, urlopen

_RETRYABLE_STATUSES = (429, 500, 502, 503, 504)


class HttpResponse(NamedTuple):
    """A status and a body, or the transport ``error`` that kept them from arriving."""

    status: int | None = None
    body: str | None = None
    error: str | None = None


# Sends a GET for a URL with a user agent, which may be None.
SendFn = Callable[[str, str | None], HttpResponse]


@dataclass(frozen=True)
class HttpClient:
    """A :data:`Send` that waits ``pause`` seconds before each request and retries passing faults.

    The wait between attempts doubles from ``backoff``, or follows the server's Retry-After, up to
    ``max_wait`` seconds.
    """

    timeout: float = 60.0
    attempts: int = 3
    pause: float = 0.0
    backoff: float = 1.0
    max_wait: float = 300.0
    open_url: Callable = urlopen
    sleep: Callable[[float], None] = time.sleep

    def __call__(self, url: str, user_agent: str | None) -> HttpResponse:
        headers = {"Accept-Encoding": "gzip"}
        if user_agent:
            headers["User-Agent"] = user_agent
        wait = self.pause
        for attempt in range(self.attempts):
            self.sleep(wait)
            answer, asked_wait = self._send(Request(url, headers=headers))
            if answer.error is None and answer.status not in _RETRYABLE_STATUSES:
                break
            wait = min(max(self.backoff * 2**attempt, asked_wait), self.max_wait)
        return answer

    def _send(self, request: Request) -> tuple[HttpResponse, int]:
        try:
            try:
                response = self.open_url(request, timeout=self.timeout)
            except HTTPError as refusal:
                response = refusal
            with response:
                content = response.read()
            if response.headers.get("Content-Encoding") == "gzip":
                content = gzip.decompress(content)
        except (OSError, HTTPException, EOFError, zlib.error) as failure:
            return HttpResponse(error=f"{type(failure).__name__}: {failure}"), 0
        retry_after = response.headers.get("Retry-After", "")
        answer = HttpResponse(response.status, content.decode("utf-8", "replace"))
        return answer, int(retry_after) if retry_after.isdecimal() else 0
