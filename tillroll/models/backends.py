"""Protocols for OCR and language model backends, with a built-in client for each."""

import json
import os
import shutil
import subprocess
import urllib.error
import urllib.request
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from http import HTTPStatus
from typing import Protocol

# Magic bytes of PNG and JPEG files.
_IMAGE_SIGNATURES = (b"\x89PNG\r\n\x1a\n", b"\xff\xd8\xff")

# HTTP statuses that indicate a bad API key or URL, regardless of the request payload.
_CONFIG_ERROR_STATUSES = (
    HTTPStatus.UNAUTHORIZED,
    HTTPStatus.PAYMENT_REQUIRED,
    HTTPStatus.FORBIDDEN,
    HTTPStatus.NOT_FOUND,
)


class BackendUnavailable(Exception):
    """The backend is missing or misconfigured. This does not imply a bad request, so the request stays pending."""


class TextRecognizer(Protocol):
    """An OCR backend that extracts text from images."""

    @property
    def name(self) -> str:
        """Identifies the recognizer and its version in stored results."""

    def connect(self) -> Callable[[bytes], str]:
        """Initialize once per task. Return a function from file bytes to text, with a form feed after each page."""


class LanguageModel(Protocol):
    """A language model backend that applies instructions to input data."""

    @property
    def name(self) -> str:
        """Identifies the model and its version in stored results."""

    def connect(self) -> Callable[[str, str], str]:
        """Initialize once per task. Return a function from instructions and untrusted data to the model's reply."""


@dataclass(frozen=True)
class PlaceholderModel:
    """Fallback used when no language model is configured. Its requests are logged and stay pending."""

    name: str = "none"

    def connect(self) -> Callable[[str, str], str]:
        def raise_unavailable(instructions: str, data: str) -> str:
            raise BackendUnavailable("no model configured")

        return raise_unavailable


@dataclass(frozen=True)
class CommandRecognizer:
    """Pipes each file through an OCR command installed on the executors, chosen by file content rather than name."""

    picture_command: Sequence[str] = ("tesseract", "stdin", "stdout", "--psm", "6")
    pdf_command: Sequence[str] = (
        "ocrmypdf",
        "--force-ocr",
        "--sidecar",
        "-",
        "-",
        os.devnull,
    )
    timeout_seconds: float = 120
    name: str = "tesseract"

    def connect(self) -> Callable[[bytes], str]:
        return self._recognize

    def _recognize(self, content: bytes) -> str:
        if content.startswith(_IMAGE_SIGNATURES):
            command = self.picture_command
        elif content.startswith(b"%PDF-") and b"%%EOF" in content:
            command = self.pdf_command
        else:
            raise ValueError("the content is neither a PNG, a JPEG nor a complete PDF")
        if shutil.which(command[0]) is None:
            raise BackendUnavailable(
                f"the text recognizer {command[0]} is not installed on this executor"
            )
        try:
            text = subprocess.check_output(
                command,
                input=content,
                stderr=subprocess.PIPE,
                timeout=self.timeout_seconds,
            )
        except subprocess.TimeoutExpired as error:
            raise TimeoutError(str(error)) from error
        return text.decode("utf-8", "replace")


@dataclass(frozen=True)
class ChatCompletionsModel:
    """A client for the chat completions HTTP API that most model servers expose.

    Executors read the API key from the environment variable ``key_variable``, so it never appears in a plan or a log.
    """

    url: str
    name: str
    key_variable: str | None = None
    timeout_seconds: float = 120

    def connect(self) -> Callable[[str, str], str]:
        headers = {"Content-Type": "application/json"}
        if self.key_variable:
            headers["Authorization"] = f"Bearer {os.environ[self.key_variable]}"

        def complete(instructions: str, data: str) -> str:
            body = {
                "model": self.name,
                "temperature": 0,
                "response_format": {"type": "json_object"},
                "messages": [
                    {"role": "system", "content": instructions},
                    {"role": "user", "content": data},
                ],
            }
            request = urllib.request.Request(
                self.url, json.dumps(body).encode(), headers
            )
            try:
                with urllib.request.urlopen(
                    request, timeout=self.timeout_seconds
                ) as response:
                    return json.load(response)["choices"][0]["message"]["content"]
            except urllib.error.HTTPError as error:
                if error.code in _CONFIG_ERROR_STATUSES:
                    raise BackendUnavailable(
                        f"the model answered HTTP {error.code}"
                    ) from error
                is_transient = (
                    error.code == HTTPStatus.TOO_MANY_REQUESTS
                    or error.code >= HTTPStatus.INTERNAL_SERVER_ERROR
                )
                raise (ConnectionError if is_transient else ValueError)(
                    f"the model answered HTTP {error.code}"
                ) from error
            except urllib.error.URLError as error:
                raise ConnectionError(str(error.reason)) from error

        return complete
