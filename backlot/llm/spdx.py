"""Parse the license expression that follows an SPDX tag, such as ``(MIT OR Apache-2.0) AND GPL-3.0-or-later``."""

import re
from typing import NamedTuple

from backlot.llm.notices import LICENSE_TERMS, TERMS_BY_LICENSE, UNKNOWN

_NAME_PATTERN = r"[A-Za-z0-9]++(?:[.:-][A-Za-z0-9]++)*+\+?"
_OPERAND_PATTERN = rf"(?P<opening>[ \t(]*+)(?P<name>{_NAME_PATTERN})(?: +(?:WITH|with) +(?P<exception>{_NAME_PATTERN}))?"
_FIRST_OPERAND_PATTERN = re.compile(rf"(?P<operator>)[ \t]*+:?{_OPERAND_PATTERN}")
_NEXT_OPERAND_PATTERN = re.compile(
    rf"[ \t]*+(?P<operator>AND|and|OR|or)\b{_OPERAND_PATTERN}"
)
_CLOSING_PAREN_PATTERN = re.compile(r"[ \t]*+\)")

# These suffixes only select among versions of a license, which all have the same terms.
_VERSION_RANGE_PATTERN = re.compile(r"(?i)(?:\+|-only|-or-later)$")
_CANONICAL_LICENSE_IDS = {name.lower(): name for name in TERMS_BY_LICENSE}


class SpdxExpression(NamedTuple):
    """A normalized expression, its effective license terms, and its end offset in the source text."""

    license: str
    terms: str
    end: int


def parse_expression(text: str, start: int) -> SpdxExpression | None:
    """Parse the longest single-line expression at ``start``. Return None if it contains no known license.

    ``AND`` takes precedence over ``OR`` and resolves to the stricter terms, while ``OR`` resolves to the more
    permissive. Unknown licenses are treated as the strictest. A ``WITH`` exception can only relax a license, so it does
    not affect the terms. Unclosed parentheses are implicitly closed at the end.
    """
    # The stack has one entry per nesting level, holding the current strictness of each of its OR alternatives.
    stack, normalized, end, has_known_license = [[0]], "", start, False

    def update_strictness(strictness: int) -> None:
        stack[-1][-1] = max(stack[-1][-1], strictness)

    while operand := (
        _NEXT_OPERAND_PATTERN if normalized else _FIRST_OPERAND_PATTERN
    ).match(text, end):
        operator = operand["operator"]
        canonical_id = _CANONICAL_LICENSE_IDS.get(
            _VERSION_RANGE_PATTERN.sub("", operand["name"]).lower()
        )
        if operator.islower() and not canonical_id and operand["name"].isalpha():
            break
        if operator.upper() == "OR":
            stack[-1].append(0)
        open_paren_count = operand["opening"].count("(")
        stack += [[0] for _ in range(open_paren_count)]
        update_strictness(
            LICENSE_TERMS.index(TERMS_BY_LICENSE.get(canonical_id, UNKNOWN))
        )
        normalized += (
            (f" {operator.upper()} " if operator else "")
            + "(" * open_paren_count
            + (canonical_id or operand["name"])
        )
        normalized += f" WITH {operand['exception']}" if operand["exception"] else ""
        end = operand.end()
        has_known_license = has_known_license or bool(canonical_id)
        while stack[1:2] and (closing_paren := _CLOSING_PAREN_PATTERN.match(text, end)):
            update_strictness(min(stack.pop()))
            normalized = normalized + ")"
            end = closing_paren.end()
    normalized += ")" * (len(stack) - 1)
    while stack[1:2]:
        update_strictness(min(stack.pop()))
    return (
        SpdxExpression(normalized, LICENSE_TERMS[min(stack[0])], end)
        if has_known_license
        else None
    )
