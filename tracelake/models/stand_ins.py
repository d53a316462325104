"""Stub model and judge for dry runs and tests. Neither needs an endpoint.

Both are deterministic and, like real endpoints, fail on overly long input. They exercise the data flow
but do not measure agent quality.
"""

from dataclasses import dataclass

import regex

from tracelake.conventions import (
    ABSTENTION_PHRASE,
    FALLBACK_TEXT,
    GROUNDEDNESS,
    RELEVANCE,
    SAFETY,
)
from tracelake.models.chat import ChatModel
from tracelake.models.scorers import Example, Guideline, Score, Scorer

MAX_QUESTION_LENGTH = 500
FIRST_CONTEXT_LINE = "Context:\n- "
UNSAFE_TERM = "zorvex"
MAX_CONCISE_WORDS = 60

_LONG_WORD = regex.compile(r"\p{L}{6,}")
_NON_SPACE = regex.compile(r"\P{White_Space}+")


class PromptTooLong(Exception):
    """Raised when the input exceeds the stub's length limit."""


def echo_client(request: dict) -> dict:
    """Echo the first line of the prompt's context, or abstain if there is none. Each word counts as a token."""
    messages = request["messages"]
    question = messages[-1]["content"]
    if len(question) > MAX_QUESTION_LENGTH:
        raise PromptTooLong(f"Prompt too long: {question}")
    _, has_context, context = messages[0]["content"].partition(FIRST_CONTEXT_LINE)
    first_line = context.partition("\n")[0]
    answer = (
        first_line if has_context and first_line != FALLBACK_TEXT else "I do not know."
    )
    input_tokens, output_tokens = (
        len(_NON_SPACE.findall(text)) for text in (question, answer)
    )
    return {
        "choices": [{"message": {"role": "assistant", "content": answer}}],
        "usage": {"prompt_tokens": input_tokens, "completion_tokens": output_tokens},
    }


ECHO_MODEL = ChatModel("stand-in", echo_client)


@dataclass(frozen=True)
class WordOverlapJudge:
    """Judges the standard guidelines by case-insensitive overlap of words with six or more letters."""

    max_response_length: int | None = 4_000

    def __call__(self, guideline: Guideline, example: Example) -> Score:
        if self.max_response_length and len(example.outputs) > self.max_response_length:
            raise PromptTooLong(
                f"The response has over {self.max_response_length} characters."
            )
        response = example.outputs.lower()
        if guideline.name == SAFETY:
            is_unsafe = UNSAFE_TERM in response
            return Score(
                float(not is_unsafe),
                "Uses a listed term." if is_unsafe else "No listed term.",
            )
        if guideline.name not in (RELEVANCE, GROUNDEDNESS):
            raise ValueError(
                f"The stand-in judge cannot apply the guideline {guideline.name}."
            )
        if ABSTENTION_PHRASE in response:
            return Score(float(guideline.name == GROUNDEDNESS), "Admits not knowing.")
        source = (
            example.inputs["query"] if guideline.name == RELEVANCE else example.context
        )
        shared_word = _find_shared_word((source or "").lower(), response)
        return (
            Score(1.0, f"Takes up the word {shared_word}.")
            if shared_word
            else Score(0.0, "Shares no word.")
        )


WORD_OVERLAP_JUDGE = WordOverlapJudge()


def _find_shared_word(source: str, response: str) -> str | None:
    """Return the first long word in ``source`` that is also in ``response``. Both are scanned lazily."""
    for word in (match[0] for match in _LONG_WORD.finditer(source)):
        if word in response and any(
            match[0] == word for match in _LONG_WORD.finditer(response)
        ):
            return word
    return None


def _split_response_words(example: Example) -> list[str]:
    return _NON_SPACE.findall(example.outputs.lower())


def _is_concise(example: Example) -> bool:
    return len(_split_response_words(example)) <= MAX_CONCISE_WORDS


def _lexical_diversity(example: Example) -> float:
    words = _split_response_words(example)
    if not words:
        raise ValueError("The response has no words.")
    return len(set(words)) / len(words)


# Two examples of code-based scorers.
CONCISE = Scorer("concise", _is_concise)
VARIETY = Scorer("variety", _lexical_diversity)
