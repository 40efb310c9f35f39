"""Clients for hosted embedding and language models, and offline stubs for dry runs."""

import json
import math
import os
import re
import time
import urllib.error
import urllib.request
import zlib
from collections.abc import Callable
from dataclasses import dataclass, field

STUB_LOCATION = "stand-in"

_RETRYABLE_STATUS_CODES = {408, 429, 500, 502, 503, 504}


@dataclass(frozen=True)
class HostedModel:
    """Client for a JSON inference endpoint.

    The bearer token is read on the executor from the environment variable named by ``token_variable``, which keeps it
    out of query plans and logs. ``transport`` sends the request and can wrap ``urlopen`` to add a proxy or signing.
    """

    url: str
    token_variable: str = "SLUICEBOX_MODEL_TOKEN"
    concurrent_calls: int = 4
    timeout_s: float = 120.0
    retries: int = 3
    first_pause_s: float = 1.0
    transport: Callable = field(default_factory=lambda: urllib.request.urlopen)

    def __post_init__(self):
        if not self.url.startswith(("https://", "http://")):
            raise ValueError(f"A hosted model needs an HTTP address, not {self.url!r}")

    def post(self, body: dict) -> list:
        """Send a POST request, retrying with exponential backoff if the service is busy or unreachable."""
        request = urllib.request.Request(
            self.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        if token := os.environ.get(self.token_variable):
            request.add_unredirected_header("Authorization", f"Bearer {token}")
        for attempt in range(self.retries):
            try:
                return self._send(request)
            except OSError as error:
                if (
                    isinstance(error, urllib.error.HTTPError)
                    and error.code not in _RETRYABLE_STATUS_CODES
                ):
                    raise
                time.sleep(self.first_pause_s * 2**attempt)
        return self._send(request)

    def _send(self, request: urllib.request.Request) -> list:
        with self.transport(request, timeout=self.timeout_s) as response:
            response_body = json.load(response)
        if not isinstance(response_body, list):
            raise RuntimeError(f"The service replied {response_body!r}")
        return response_body


@dataclass(frozen=True)
class HostedEmbeddingModel(HostedModel):
    """Client for a feature-extraction endpoint that returns one embedding per text."""

    texts_per_call: int = 32

    def __call__(self, text: str) -> list[float]:
        (vector,) = self.embed_many([text])
        return vector

    def embed_many(self, texts: list[str]) -> list[list[float]]:
        return self.post({"inputs": texts, "options": {"wait_for_model": True}})


class HostedLanguageModel(HostedModel):
    """Client for a text-generation endpoint. Bypasses the endpoint's cache so that each response is freshly sampled."""

    def __call__(self, prompt: str, **parameters) -> str:
        generations = self.post(
            {
                "inputs": prompt,
                "parameters": parameters,
                "options": {"use_cache": False},
            }
        )
        return generations[0]["generated_text"]


@dataclass(frozen=True)
class WordHashEmbedding:
    """Stub embedding model that hashes ASCII words into ``dimensions`` buckets and L2-normalizes the counts."""

    dimensions: int = 64

    def __call__(self, text: str) -> list[float]:
        counts = [0] * self.dimensions
        for word in re.findall(rb"[a-z0-9]+", text.encode().lower()):
            counts[zlib.crc32(word) % self.dimensions] += 1
        norm = math.hypot(*counts)
        if not norm:
            raise ValueError("The text has no ASCII word")
        return [count / norm for count in counts]


@dataclass(frozen=True)
class EchoLanguageModel:
    """Stub language model that echoes the last words of the prompt and enforces a context limit like a real model."""

    context_length: int = 8000

    def __call__(self, prompt: str, max_new_tokens: int, **sampling_params) -> str:
        if len(prompt) > self.context_length:
            raise ValueError(
                f"The prompt has {len(prompt)} characters; the context holds {self.context_length}"
            )
        return b" ".join(prompt.encode().split()[-max_new_tokens:]).decode()


def open_embedding_model(location: str) -> HostedEmbeddingModel | WordHashEmbedding:
    """Return a client for the embedding model at a URL, or the offline stub if ``location`` is 'stand-in'."""
    return (
        WordHashEmbedding()
        if location == STUB_LOCATION
        else HostedEmbeddingModel(location)
    )


def open_language_model(location: str) -> HostedLanguageModel | EchoLanguageModel:
    """Return a client for the language model at a URL, or the offline stub if ``location`` is 'stand-in'."""
    return (
        EchoLanguageModel()
        if location == STUB_LOCATION
        else HostedLanguageModel(location)
    )
