"""What licences allow, and SPDX licence expressions such as ``MIT OR (GPL-2.0 WITH Classpath-exception-2.0)``."""

from __future__ import annotations

import re
from typing import NamedTuple

UNKNOWN = "unknown"
# Restriction score per license family, from 0 (unrestricted reuse) to 1 (no reuse).
RESTRICTIONS = {
    "public-domain": 0.0,
    "mit": 0.1,
    "isc": 0.1,
    "bsd": 0.1,
    "zlib": 0.1,
    "apache": 0.2,
    "cc-by": 0.2,
    "mpl": 0.4,
    "epl": 0.4,
    "lgpl": 0.5,
    "cc-by-sa": 0.6,
    "gfdl": 0.6,
    "gpl": 0.7,
    "agpl": 0.8,
    "cc-by-nc": 0.9,
    "cc-by-nd": 0.9,
    UNKNOWN: 0.9,
    "reserved": 1.0,
}
# Identifiers that are not prefixed with their family name.
_ALIASES = {
    "cc0": "public-domain",
    "unlicense": "public-domain",
    "pddl": "public-domain",
    "0bsd": "bsd",
}
# These exceptions let other works use the licensed work freely, reducing the license to weak copyleft.
_LINKING_EXCEPTIONS = (
    "autoconf",
    "bison",
    "classpath",
    "font",
    "gcc",
    "linux-syscall",
    "llvm",
)
_COPYLEFT_FAMILIES = ("lgpl", "gpl", "agpl")

_PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}
_TOKEN_PATTERN = re.compile(
    r"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?)"
)


class Terms(NamedTuple):
    """The least restrictive way to satisfy an expression. ``license`` is the strictest license in that choice."""

    restriction: float
    license: str


def family(identifier: str) -> str:
    """Return the license family of an identifier by longest prefix match."""
    parts = identifier.lower().rstrip("+").split("-", 3)
    prefixes = ("-".join(parts[:count]) for count in (3, 2, 1))
    return next(
        (
            _ALIASES.get(name, name)
            for name in prefixes
            if name in RESTRICTIONS or name in _ALIASES
        ),
        UNKNOWN,
    )


def tokenize_expression(text: str, start: int = 0) -> tuple[list[str], int]:
    """Return the tokens and end offset of the expression at ``start``, ignoring trailing prose or markup."""
    tokens, expects_operator = [], False
    while match := _TOKEN_PATTERN.match(text, start):
        token = match[1].upper() if match[1].upper() in _PRECEDENCE else match[1]
        if expects_operator and token != ")" and token not in _PRECEDENCE:
            break
        tokens.append(token)
        expects_operator = token != "(" and token not in _PRECEDENCE
        start = match.end()
    return tokens, start


def to_postfix(tokens: list[str]) -> list[str]:
    """Convert infix tokens to postfix with the shunting-yard algorithm. Raises ``ValueError`` on malformed input."""
    output = []
    operator_stack = []
    expects_operand = True
    for token in tokens:
        if expects_operand == (token == ")" or token in _PRECEDENCE):
            raise ValueError(f"{token!r} is out of place")
        expects_operand = token == "(" or token in _PRECEDENCE
        if token == "(":
            operator_stack.append(token)
        elif token == ")" or token in _PRECEDENCE:
            while (
                operator_stack
                and operator_stack[-1] != "("
                and _PRECEDENCE[operator_stack[-1]] >= _PRECEDENCE.get(token, 0)
            ):
                output.append(operator_stack.pop())
            if token != ")":
                operator_stack.append(token)
            elif operator_stack:
                operator_stack.pop()
            else:
                raise ValueError("a parenthesis is closed but not opened")
        else:
            output.append(token)
    if expects_operand or "(" in operator_stack:
        raise ValueError("the expression is incomplete")
    return output + operator_stack[::-1]


def extract_license_ids(postfix: list[str]) -> list[str]:
    """Return the license identifiers in a postfix expression, excluding exception identifiers."""
    return [
        token
        for token, next_token in zip(postfix, [*postfix[1:], ""])
        if token not in _PRECEDENCE and next_token != "WITH"
    ]


def evaluate(postfix: list[str]) -> Terms:
    """Evaluate a postfix expression.

    ``OR`` takes the less restrictive operand, ``AND`` the more restrictive, and ``WITH`` may relax one license.
    """
    stack: list[Terms | str] = []
    for token in postfix:
        if token not in _PRECEDENCE:
            stack.append(token)
            continue
        right, left = stack.pop(), stack.pop()
        if token == "WITH":
            stack.append(_apply_exception(left, right))
        else:
            stack.append(
                (max if token == "AND" else min)(_to_terms(left), _to_terms(right))
            )
    return _to_terms(stack.pop())


def _to_terms(operand: Terms | str) -> Terms:
    return (
        Terms(RESTRICTIONS[family(operand)], operand)
        if isinstance(operand, str)
        else operand
    )


def _apply_exception(identifier: Terms | str, exception: Terms | str) -> Terms:
    if not (isinstance(identifier, str) and isinstance(exception, str)):
        raise ValueError("WITH joins one licence and one exception")
    is_relaxed = family(
        identifier
    ) in _COPYLEFT_FAMILIES and exception.lower().startswith(_LINKING_EXCEPTIONS)
    return Terms(
        RESTRICTIONS["mpl" if is_relaxed else family(identifier)],
        f"{identifier} WITH {exception}",
    )
