"""Load the hosted model and its rate limit from the Spark session configuration."""

from pyspark.sql import SparkSession

from tracelake.models.chat import ChatModel, HttpChatClient
from tracelake.models.pacing import Pacing

URL_SETTING = "spark.tracelake.model.url"
NAME_SETTING = "spark.tracelake.model.name"
TOKEN_VARIABLE_SETTING = "spark.tracelake.model.tokenVariable"
TASKS_SETTING = "spark.tracelake.model.tasks"
CALLS_PER_SECOND_SETTING = "spark.tracelake.model.callsPerSecond"

DEFAULT_TASKS = 8
DEFAULT_CALLS_PER_SECOND = 5


def get_hosted_model(spark: SparkSession) -> ChatModel:
    """Return the model for the configured chat-completions endpoint. Raise if its URL or name is unset."""
    url, name = (
        spark.conf.get(setting, "").strip() for setting in (URL_SETTING, NAME_SETTING)
    )
    if not (url and name):
        raise ValueError(
            f"A hosted model needs the settings {URL_SETTING} and {NAME_SETTING}."
        )
    return ChatModel(
        name, HttpChatClient(url, spark.conf.get(TOKEN_VARIABLE_SETTING, None))
    )


def get_hosted_rate_limit(spark: SparkSession) -> Pacing:
    """Return the configured rate limit for the endpoint."""
    return Pacing(
        int(spark.conf.get(TASKS_SETTING, str(DEFAULT_TASKS))),
        float(spark.conf.get(CALLS_PER_SECOND_SETTING, str(DEFAULT_CALLS_PER_SECOND))),
    )
