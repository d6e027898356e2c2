"""Pluggable providers that generate answers from prompts."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from usage_ledger.errors import ConfigurationError
from usage_ledger.explain.remote import CallPolicy, Endpoint, with_model_output
from usage_ledger.schemas import STRING, record

PROVIDER_CONF_KEY = "spark.usage_ledger.provider"

# Canned answers by keyword. If a prompt contains several keywords, the first listed here takes precedence.
KEYWORD_ANSWERS = {
    "EC2": (
        "The cost increase is likely driven by higher EC2 compute usage. This may indicate additional "
        "instances launched, increased runtime, or migration to larger instance types."
    ),
    "S3": (
        "The cost increase appears to be related to higher S3 storage or data transfer usage. This could be "
        "caused by increased object storage or cross-region transfer activity."
    ),
}
DEFAULT_ANSWER = (
    "The cost change appears linked to increased service consumption. Further breakdown by service and "
    "usage type is recommended."
)


class AnswerProvider(Protocol):
    name: str

    def answer(self, prompts: DataFrame) -> DataFrame:
        """Add an ``answer`` for each ``prompt``, and an ``answer_error`` column explaining any null answer."""


@dataclass(frozen=True)
class RuleBasedProvider:
    """Offline provider that selects a canned answer based on the service mentioned in the prompt."""

    name: str = "rules"

    def answer(self, prompts: DataFrame) -> DataFrame:
        matches = [
            when(col("prompt").contains(keyword), text)
            for keyword, text in KEYWORD_ANSWERS.items()
        ]
        answer = coalesce(*matches, lit(DEFAULT_ANSWER))
        return prompts.withColumns(
            {"answer": answer, "answer_error": lit(None).cast("string")}
        )


def _generate_and_validate(
    generate: Callable[[str], str], prompts: list[str]
) -> list[str]:
    answers = [generate(prompt) for prompt in prompts]
    if not all(isinstance(answer, str) for answer in answers):
        raise ValueError("the model's answer is not a text")
    return answers


@dataclass(frozen=True)
class ClientProvider:
    """Provider backed by a callable that maps a prompt to an answer, such as ``Endpoint.generate``."""

    name: str
    generate: Callable[[str], str]
    policy: CallPolicy = CallPolicy()

    def answer(self, prompts: DataFrame) -> DataFrame:
        model_fn = partial(_generate_and_validate, self.generate)
        return with_model_output(
            prompts,
            "prompt",
            model_fn,
            record(answer=STRING, answer_error=STRING),
            self.policy,
        )


def get_configured_provider(spark: SparkSession) -> AnswerProvider:
    """Return the provider configured by ``spark.usage_ledger.provider``: 'rules' (default) or 'hosted'."""
    provider_type = spark.conf.get(PROVIDER_CONF_KEY, "rules")
    if provider_type == "rules":
        return RuleBasedProvider()
    if provider_type == "hosted":
        endpoint = Endpoint.from_settings(spark, PROVIDER_CONF_KEY)
        return ClientProvider(
            endpoint.model,
            endpoint.generate,
            CallPolicy.from_settings(spark, PROVIDER_CONF_KEY),
        )
    raise ConfigurationError(
        f"unknown answer provider {provider_type!r}; choose 'rules' or 'hosted'"
    )
