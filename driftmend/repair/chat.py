"""HTTP client for model servers that implement the chat-completions JSON API."""

import json
import time
import urllib.error
import urllib.request
from collections.abc import Mapping
from http import HTTPStatus

from driftmend.repair.agents import ChatFn


def create_http_chat(
    url: str,
    model: str | Mapping[str, str],
    headers: Mapping[str, str] | None = None,
    timeout: float = 120.0,
    retries: int = 4,
) -> ChatFn:
    """Create a :data:`ChatFn` that posts to ``url``.

    ``model`` is a single model name or a mapping from agent to model name.

    Rate-limit, server and network errors are retried with exponential backoff. Any other error
    fails the Spark task, so an outage is never mistaken for a rejected patch.
    """
    request_headers = {"Content-Type": "application/json", **(headers or {})}

    def post(body: bytes) -> str:
        request = urllib.request.Request(url, body, request_headers)
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return json.load(response)["choices"][0]["message"]["content"]

    def is_transient(error: OSError) -> bool:
        if not isinstance(error, urllib.error.HTTPError):
            return True
        return error.code == HTTPStatus.TOO_MANY_REQUESTS or error.code >= 500

    def chat(agent: str, system_prompt: str, user_prompt: str) -> str:
        payload = {
            "model": model if isinstance(model, str) else model[agent],
            "temperature": 0,
            "messages": [
                {"role": "system", "content": system_prompt},
                {"role": "user", "content": user_prompt},
            ],
        }
        body = json.dumps(payload).encode()
        for attempt in range(retries):
            try:
                return post(body)
            except OSError as error:
                if not is_transient(error):
                    raise
                time.sleep(2**attempt)
        return post(body)

    return chat
