"""Licence restriction scores and evaluation of SPDX licence expressions."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

PUBLIC = 0.0
PERMISSIVE = 0.1
WEAK_COPYLEFT = 0.4
COPYLEFT = 0.6
UNKNOWN = 0.7
LIMITED = 0.9
RESERVED = 1.0

# Maps each label (an SPDX identifier as returned by `normalize_license_id`) to a restriction score from 0 to 1.
RESTRICTION = {
    **dict.fromkeys(("cc0-1", "unlicense", "0bsd", "public-domain"), PUBLIC),
    **dict.fromkeys(
        (
            "mit",
            "apache-2",
            "bsd",
            "bsd-2-clause",
            "bsd-3-clause",
            "isc",
            "zlib",
            "cc-by",
        ),
        PERMISSIVE,
    ),
    **dict.fromkeys(
        ("mpl-2", "epl-2", "lgpl", "lgpl-2", "lgpl-2.1", "lgpl-3"), WEAK_COPYLEFT
    ),
    **dict.fromkeys(("gpl", "gpl-2", "gpl-3", "agpl-3", "gfdl", "cc-by-sa"), COPYLEFT),
    **dict.fromkeys(("cc-by-nc", "cc-by-nc-sa", "cc-by-nc-nd", "cc-by-nd"), LIMITED),
    "all-rights-reserved": RESERVED,
}

# SPDX exceptions that allow linking to a copyleft work without inheriting its licence.
LINKING_EXCEPTIONS = frozenset(
    (
        "classpath-exception-2",
        "gcc-exception-2",
        "gcc-exception-3.1",
        "linux-syscall-note",
        "llvm-exception",
    )
)

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(
    r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)", re.IGNORECASE | re.ASCII
)


class MalformedExpressionError(ValueError):
    """Raised when a licence expression is missing an operand or parenthesis, or has invalid WITH operands."""


class LicenseTerms(NamedTuple):
    """An evaluated expression: the licences it names and the lowest restriction score that satisfies it."""

    expression: str
    labels: tuple[str, ...]
    restriction: float


def normalize_license_id(identifier: str) -> str:
    """Lowercase an identifier and strip "only", "or later", a trailing ".0" and Creative Commons or GFDL versions."""
    label = re.sub(r"(\.0)?(-only|-or-later|\+)?$", "", identifier.lower())
    return (
        re.sub(r"-[\d.]+$", "", label) if label.startswith(("cc-by", "gfdl")) else label
    )


def get_license_terms(label: str) -> LicenseTerms:
    """Return the terms of a single licence."""
    return LicenseTerms(label, (label,), RESTRICTION.get(label, UNKNOWN))


def _tokenize(text: str, position: int) -> Iterator[str]:
    while match := _TOKEN.match(text, position):
        position = match.end()
        yield match[1].lower()


def _to_postfix(tokens: Iterator[str]) -> list[str]:
    """Convert tokens to postfix with the shunting-yard algorithm, ignoring text after a complete expression."""
    output = []
    operator_stack = []
    expects_operand = True
    for token in tokens:
        if expects_operand and token == "(":
            operator_stack.append(token)
        elif expects_operand and token != ")" and token not in _PRECEDENCE:
            output.append(token)
            expects_operand = False
        elif not expects_operand and token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and "(" in operator_stack:
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
        else:
            break
    if expects_operand or "(" in operator_stack:
        raise MalformedExpressionError("an operand or a closing bracket is missing")
    return output + operator_stack[::-1]


def _combine(operator: str, left: LicenseTerms, right: LicenseTerms) -> LicenseTerms:
    expression = f"({left.expression} {operator.upper()} {right.expression})"
    if operator != "with":
        aggregate = min if operator == "or" else max
        labels = tuple(dict.fromkeys(left.labels + right.labels))
        return LicenseTerms(
            expression, labels, aggregate(left.restriction, right.restriction)
        )
    if any(operand.labels != (operand.expression,) for operand in (left, right)):
        raise MalformedExpressionError("WITH takes one licence and one exception")
    exception_applies = (
        left.restriction == COPYLEFT and right.expression in LINKING_EXCEPTIONS
    )
    return LicenseTerms(
        expression,
        left.labels,
        WEAK_COPYLEFT if exception_applies else left.restriction,
    )


def evaluate_expression(text: str, position: int = 0) -> LicenseTerms:
    """Evaluate the SPDX expression starting at `position`, reading no further than the end of the line.

    WITH binds tighter than AND, and AND tighter than OR. OR takes the less restrictive operand, AND
    takes the more restrictive one, and a linking exception turns copyleft into weak copyleft.
    """
    operands = []
    for token in _to_postfix(_tokenize(text, position)):
        if token in _PRECEDENCE:
            right = operands.pop()
            operands.append(_combine(token, operands.pop(), right))
        else:
            operands.append(get_license_terms(normalize_license_id(token)))
    return operands[0]
