"""Chat models with a pluggable client."""

import json
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

# A client takes a chat-completions request and returns the response, both as plain JSON values. It is
# pickled and sent to the executors, so it should open connections lazily.
ChatClient = Callable[[dict], dict]

RETRYABLE_STATUS = frozenset({408, 429, 500, 502, 503, 504})


class ChatResponse(NamedTuple):
    """A model's answer, with its input and output token counts if reported."""

    answer: str
    input_tokens: int | None
    output_tokens: int | None


@dataclass(frozen=True)
class ChatModel:
    """A named model with its client and generation parameters."""

    name: str
    client: ChatClient
    max_tokens: int = 200
    temperature: float = 0.2

    def ask(self, messages: list[dict]) -> str:
        """Call the model and return the content of the first choice in its response."""
        return self.complete(messages).answer

    def complete(self, messages: list[dict]) -> ChatResponse:
        """Like ``ask``, but also return the token counts."""
        response = self.client(
            {
                "model": self.name,
                "messages": messages,
                "max_tokens": self.max_tokens,
                "temperature": self.temperature,
            }
        )
        content = response["choices"][0]["message"]["content"]
        if not isinstance(content, str):
            raise ValueError("The model's reply holds no text.")
        token_counts = [
            (response.get("usage") or {}).get(name)
            for name in ("prompt_tokens", "completion_tokens")
        ]
        return ChatResponse(
            sanitize_surrogates(content),
            *[count if type(count) is int else None for count in token_counts],
        )


@dataclass(frozen=True)
class HttpChatClient:
    """Chat-completions HTTP client that retries throttling and transient errors with exponential backoff.

    Attributes:
        token_variable: the environment variable from which each executor reads its bearer token.
            The token itself is never serialized with the job.
    """

    url: str
    token_variable: str | None = None
    timeout_seconds: float = 60
    retries: int = 4
    first_wait_seconds: float = 1

    def __call__(self, request: dict) -> dict:
        for attempt in range(self.retries):
            backoff = self.first_wait_seconds * 2**attempt
            try:
                return self._post(request)
            except urllib.error.HTTPError as error:
                if error.code not in RETRYABLE_STATUS:
                    raise
                retry_after = error.headers.get("Retry-After", "")
                time.sleep(
                    max(backoff, int(retry_after))
                    if retry_after.isdecimal()
                    else backoff
                )
            except OSError:
                time.sleep(backoff)
        return self._post(request)

    def _post(self, request: dict) -> dict:
        body = json.dumps(request).encode()
        http_request = urllib.request.Request(
            self.url, body, {"Content-Type": "application/json"}
        )
        if self.token_variable:
            http_request.add_unredirected_header(
                "Authorization", f"Bearer {os.environ[self.token_variable]}"
            )
        with urllib.request.urlopen(
            http_request, timeout=self.timeout_seconds
        ) as response:
            return json.load(response)


def sanitize_surrogates(text: str) -> str:
    """Replace lone surrogates, which Spark cannot store. They occur when a response is truncated mid-emoji."""
    return text if text.isascii() else text.encode(errors="replace").decode()
