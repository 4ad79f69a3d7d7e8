"""One HTTP GET with retries, for use inside tasks."""

import time
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.request import Request, urlopen

_TIMEOUT_SECONDS = 60
_PAUSES_SECONDS = (1, 4)
_WORTH_RETRYING = (None, 429, 500, 502, 503, 504)


class Reply(NamedTuple):
    """``status`` is None if the call did not get through."""

    status: int | None
    body: str | None = None
    header: str | None = None


def get(
    url: str, headers: dict[str, str] | None = None, keep_header: str | None = None
) -> Reply:
    """Fetch ``url``. Failures come back as replies, so no error message can show a key."""
    request = Request(url, headers=headers or {})
    reply = _send_request(request, keep_header)
    for pause in _PAUSES_SECONDS:
        if reply.status not in _WORTH_RETRYING:
            break
        time.sleep(pause)
        reply = _send_request(request, keep_header)
    return reply


def _send_request(request: Request, keep_header: str | None) -> Reply:
    try:
        with urlopen(request, timeout=_TIMEOUT_SECONDS) as response:
            header = response.headers.get(keep_header) if keep_header else None
            return Reply(
                response.status, response.read().decode(errors="replace"), header
            )
    except HTTPError as error:
        return Reply(error.code)
    except (OSError, HTTPException):
        return Reply(None)
