"""Call a hosted model from Spark tasks with bounded concurrency and retries.

Individual request failures are recorded in an error column. An unavailable model fails the job.
"""

import itertools
import json
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from usage_ledger.errors import ConfigurationError, ModelUnavailableError
from usage_ledger.workspace import materialize

# (result, None) on success, or (None, error message) on failure.
CallResult = tuple[object, str | None]

# Retryable client errors: Request Timeout and Too Many Requests.
_TRANSIENT_STATUSES = (408, 429)
# Client errors that would affect every request: Unauthorized, Forbidden and Not Found.
_FATAL_STATUSES = (401, 403, 404)


def _is_permanent(error: Exception) -> bool:
    return (
        isinstance(error, urllib.error.HTTPError)
        and error.code < 500
        and error.code not in _TRANSIENT_STATUSES
    )


def _is_fatal(error: Exception) -> bool:
    has_fatal_status = (
        isinstance(error, urllib.error.HTTPError) and error.code in _FATAL_STATUSES
    )
    return has_fatal_status or isinstance(error, ModelUnavailableError)


def _to_error_result(error: Exception) -> CallResult:
    return None, f"{type(error).__name__}: {error}"


@dataclass(frozen=True)
class CallPolicy:
    """Retry and concurrency policy. At most ``tasks * threads`` calls are in flight, regardless of cluster size.

    Once ``outage_after`` consecutive requests have exhausted their ``attempts``, the model is considered down and
    ``ModelUnavailableError`` is raised.
    """

    tasks: int = 8
    threads: int = 4
    attempts: int = 4
    first_pause_seconds: float = 0.5
    outage_after: int = 16

    def __post_init__(self):
        if min(self.tasks, self.threads, self.attempts) < 1:
            raise ConfigurationError("tasks, threads and attempts must be at least 1")

    @classmethod
    def from_settings(cls, spark: SparkSession, prefix: str) -> "CallPolicy":
        """Build a policy from the Spark config keys ``<prefix>.tasks``, ``.threads`` and ``.attempts``."""
        overrides = {
            key: spark.conf.get(f"{prefix}.{key}", None)
            for key in ("tasks", "threads", "attempts")
        }
        return cls(**{key: int(value) for key, value in overrides.items() if value})

    def call_each(self, func: Callable, requests: Sequence) -> list[CallResult]:
        """Call ``func`` on each request concurrently, retrying transient errors with exponential backoff."""
        consecutive_failures = []

        def call_with_retries(request) -> CallResult:
            for attempt in itertools.count(1):
                try:
                    result = func(request)
                except Exception as error:
                    if _is_fatal(error):
                        raise ModelUnavailableError(
                            f"the model can't be used: {error}"
                        ) from error
                    if _is_permanent(error):
                        return _to_error_result(error)
                    if attempt == self.attempts:
                        consecutive_failures.append(request)
                        if len(consecutive_failures) >= self.outage_after:
                            raise ModelUnavailableError(
                                f"{len(consecutive_failures)} requests in a row failed: {error}"
                            ) from error
                        return _to_error_result(error)
                    time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
                else:
                    consecutive_failures.clear()
                    return result, None

        with ThreadPoolExecutor(self.threads) as pool:
            return list(pool.map(call_with_retries, requests))

    def call_in_bundles(
        self, func: Callable[[list], list], texts: list[str], batch_size: int
    ) -> list[CallResult]:
        """Call ``func`` on batches of up to ``batch_size`` texts and return one result per text."""
        batches = [
            texts[start : start + batch_size]
            for start in range(0, len(texts), batch_size)
        ]
        results = []
        for batch, (outputs, error) in zip(batches, self.call_each(func, batches)):
            results += (
                [(None, error)] * len(batch)
                if error
                else [(output, None) for output in outputs]
            )
        if batch_size > 1:
            # Retry failed texts individually so that one rejected text does not fail the rest of its batch.
            failed_indices = [i for i, (_, error) in enumerate(results) if error]
            for i, result in zip(
                failed_indices,
                self.call_in_bundles(func, [texts[i] for i in failed_indices], 1),
            ):
                results[i] = result
        return results


def with_model_output(
    df: DataFrame,
    text_column: str,
    model_fn: Callable[[list[str]], list],
    output_schema: StructType,
    policy: CallPolicy,
    batch_size: int = 1,
) -> DataFrame:
    """Apply ``model_fn`` to ``text_column`` and add the result and error columns defined by ``output_schema``.

    Model calls are billed, so texts are deduplicated first and the results are materialized to avoid recomputation.
    """
    arrow_type = to_arrow_type(output_schema)

    def call_model(texts):
        return pa.array(
            policy.call_in_bundles(model_fn, texts.to_pylist(), batch_size), arrow_type
        )

    model_output = arrow_udf(call_model, output_schema).asNondeterministic()(
        text_column
    )
    distinct_texts = (
        df.select(text_column)
        .dropna()
        .distinct()
        .repartition(policy.tasks, xxhash64(text_column))
    )
    results_df = materialize(
        distinct_texts.withColumn("_called", model_output).select(
            text_column, "_called.*"
        ),
        "model-output",
    )
    base_df = df.drop(*output_schema.names)
    return base_df.join(results_df, text_column, "left").select(
        *base_df.columns, *output_schema.names
    )


def post_json(url: str, body: dict, headers: dict, timeout: float) -> dict:
    request = urllib.request.Request(
        url, json.dumps(body).encode(), {"Content-Type": "application/json", **headers}
    )
    with urllib.request.urlopen(request, timeout=timeout) as response:
        return json.load(response)


@dataclass(frozen=True)
class Endpoint:
    """Client for an OpenAI-compatible embeddings or chat completions endpoint.

    The access token is read on the executor from the environment variable named by ``token_variable``, so it never
    appears in a query plan or log. ``send`` can be overridden, for example to sign requests.
    """

    url: str
    model: str
    token_variable: str | None = None
    timeout_seconds: float = 60.0
    send: Callable[[str, dict, dict, float], dict] = post_json

    @classmethod
    def from_settings(cls, spark: SparkSession, prefix: str) -> "Endpoint":
        """Build an endpoint from the Spark config keys ``<prefix>.url``, ``.model`` and ``.tokenVariable``."""
        url, model, token_variable = (
            spark.conf.get(f"{prefix}.{key}", None)
            for key in ("url", "model", "tokenVariable")
        )
        if not url or not model:
            raise ConfigurationError(
                f"a hosted model needs the settings {prefix}.url and {prefix}.model"
            )
        return cls(url, model, token_variable)

    def _post(self, **body) -> dict:
        headers = (
            {"Authorization": f"Bearer {os.environ[self.token_variable]}"}
            if self.token_variable
            else {}
        )
        return self.send(
            self.url, {"model": self.model, **body}, headers, self.timeout_seconds
        )

    def embed(self, texts: list[str]) -> list[list[float]]:
        items = self._post(input=texts)["data"]
        return [
            item["embedding"] for item in sorted(items, key=lambda item: item["index"])
        ]

    def generate(self, prompt: str) -> str:
        return self._post(messages=[{"role": "user", "content": prompt}])["choices"][0][
            "message"
        ]["content"]
