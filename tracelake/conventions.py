"""Semantic conventions for telemetry: attribute keys and well-known values."""

# Span attributes.
SPAN_TYPE = "span.type"
INPUTS = "span.inputs"
OUTPUTS = "span.outputs"
USER_ID = "user.id"
FEATURE_FLAG = "feature.flag"
AGENT_VERSION = "agent.version"
QUESTION_ID = "question.id"
RUN_ID = "run.id"
MODEL = "model"
INPUT_TOKENS = "tokens.input"
OUTPUT_TOKENS = "tokens.output"

# Event and resource attributes.
EXCEPTION_EVENT = "exception"
EXCEPTION_TYPE = "exception.type"
EXCEPTION_MESSAGE = "exception.message"
INSTANCE_ID = "service.instance.id"
EXPERIMENT_ID = "experiment.id"

# Span types.
AGENT = "AGENT"
CHAIN = "CHAIN"
LLM = "LLM"
RETRIEVER = "RETRIEVER"
TOOL = "TOOL"

# Span kind and status codes.
KIND_INTERNAL = "SPAN_KIND_INTERNAL"
STATUS_OK = "STATUS_CODE_OK"
STATUS_ERROR = "STATUS_CODE_ERROR"

# Scorer names and assessment sources.
RELEVANCE = "relevance_to_query"
SAFETY = "safety"
GROUNDEDNESS = "grounded_in_context"
USER_FEEDBACK = "user_feedback"
JUDGE = "judge"
CODE = "code"
HUMAN = "human"

# The placeholder that a retriever returns when it finds nothing.
FALLBACK_ID = "fallback"
FALLBACK_TEXT = "(no relevant context found)"

# The placeholder for a missing request or response in an evaluation dataset.
MISSING_VALUE_TEXT = "None"

# The phrase that marks an answer as an abstention because the context did not cover the question.
ABSTENTION_PHRASE = "do not know"
