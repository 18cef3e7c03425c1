"""Infer credential formats from labelled examples and score strings by log-likelihood ratio against ordinary text."""

from __future__ import annotations

import math
import random
import re
import string
from collections.abc import Collection, Mapping
from typing import NamedTuple

from tillstar.llm.grammars import Automaton, infer_automaton

MIN_EXAMPLES = 30

_BASE62 = string.ascii_letters + string.digits
_ALPHABETS = {
    "digits": string.digits,
    "HEX": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base62": _BASE62,
    "base64": _BASE62 + "+/",
    "url64": _BASE62 + "-_",
}

# Publicly documented formats of common credentials; <alphabet length> is a placeholder for random characters.
CREDENTIAL_TEMPLATES = {
    "aws_session": "ASIA<base32 16>",
    "base64_key": "<base64 40>",
    "github": "ghp_<base62 36>",
    "gitlab": "glpat-<url64 20>",
    "google": "AIza<url64 35>",
    "jwt": "eyJ<url64 33>.eyJ<url64 40>.<url64 43>",
    "npm": "npm_<base62 36>",
    "slack": "xoxb-<digits 12>-<digits 12>-<base62 24>",
    "stripe": "sk_live_<base62 24>",
    "upper_hex": "<HEX 32>",
}

# Markov model of ordinary words, identifiers, paths and numbers, with transitions between character classes.
_TEXT_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_.-",
)
_TEXT_TRANSITION_PROBS = (
    (0.85, 0.05, 0.02, 0.08),
    (0.40, 0.50, 0.03, 0.07),
    (0.04, 0.03, 0.73, 0.20),
    (0.55, 0.20, 0.20, 0.05),
)
_CLASS_BY_CHAR = {
    char: class_id
    for class_id, chars in enumerate(_TEXT_CHAR_CLASSES)
    for char in chars
}
_TEXT_END_PROB = 0.04


class CredentialFormat(NamedTuple):
    """The automaton inferred for a credential label and the length of its shortest example."""

    label: str
    automaton: Automaton
    min_length: int


def generate_synthetic_credentials(
    examples_per_template: int = 120, seed: int = 0
) -> dict[str, list[str]]:
    """Generate random examples of each template, keyed by label. None are real credentials."""
    rng = random.Random(seed)

    def fill_placeholder(match: re.Match) -> str:
        return "".join(rng.choices(_ALPHABETS[match[1]], k=int(match[2])))

    return {
        label: [
            re.sub(r"<(\w+) (\d+)>", fill_placeholder, template)
            for _ in range(examples_per_template)
        ]
        for label, template in CREDENTIAL_TEMPLATES.items()
    }


def infer_formats(credentials: Mapping[str, Collection[str]]) -> list[CredentialFormat]:
    """Infer a format for each label that has at least `MIN_EXAMPLES` distinct credentials."""
    return [
        CredentialFormat(label, infer_automaton(set(values)), min(map(len, values)))
        for label, values in sorted(credentials.items())
        if len(set(values)) >= MIN_EXAMPLES
    ]


def _text_log_likelihood(value: str) -> float:
    total, prev_id = math.log(_TEXT_END_PROB), -1
    for char in value:
        class_id = _CLASS_BY_CHAR.get(char, -1)
        total += math.log(
            (1 - _TEXT_END_PROB)
            * _TEXT_TRANSITION_PROBS[prev_id][class_id]
            / len(_TEXT_CHAR_CLASSES[class_id])
        )
        prev_id = class_id
    return total


def best_format(
    value: str, formats: Collection[CredentialFormat]
) -> tuple[str, float] | tuple[None, None]:
    """Return the most likely format's label and log odds against ordinary text, or `(None, None)` if none match."""
    scores = (
        (fmt.automaton.log_likelihood(value), fmt.label)
        for fmt in formats
        if len(value) >= fmt.min_length
    )
    log_likelihood, label = max(scores, default=(-math.inf, None))
    return (
        (None, None)
        if log_likelihood == -math.inf
        else (label, log_likelihood - _text_log_likelihood(value))
    )
