"""Detect PII in a text: matches of known formats, plus candidate identifiers and their context patterns."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple


class Mention(NamedTuple):
    """A text span with code point offsets (``end`` is exclusive). ``kind`` is None for candidates."""

    kind: str | None
    start: int
    end: int
    value: str
    patterns: list[str]


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_valid_ip(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_valid_card(value: str) -> bool:
    digits = _extract_digits(value)
    luhn_terms = (
        sum(divmod(int(digit) * (1 + idx % 2), 10))
        for idx, digit in enumerate(reversed(digits))
    )
    return 16 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


# Regex and validator for each known PII format. The optional email domain and the IP lookbehind do not affect the
# results; they prevent quadratic rescanning of long runs of letters or digits.
PII_FORMATS: dict[str, tuple[re.Pattern, Callable[[str], bool]]] = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+)?"),
        lambda value: "@" in value,
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+){3}"), _is_valid_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_valid_card),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
    ),
}

# Every identifier contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"

_GROUPED_NUMBER_PATTERN = r"(?<![\w.+-])\+?\(?[0-9]{1,5}\)?(?:[ -]\(?[0-9]{2,7}\)?){1,5}(?<=[0-9])(?![\w@]|[.-]\w)"
_TOKEN_PATTERN = r"(?<![\w.%+@-])[.%-]*+((?=[\w.%+-]*?[0-9@])[\w.%+@-]*\w)"
_CANDIDATE_PATTERN = re.compile(f"({_GROUPED_NUMBER_PATTERN})|{_TOKEN_PATTERN}")
_MIN_CANDIDATE_LENGTH = 6
_CONTEXT_CHARS = 48


def find_mentions(text: str) -> list[Mention]:
    """Return all known-format matches and all candidates that do not overlap them. Mentions never span lines."""
    mentions, offset = [], 0
    for line in text.split("\n"):
        if re.search(PREFILTER_PATTERN, line):
            for kind, start, end in _find_spans(line):
                mentions.append(
                    Mention(
                        kind,
                        offset + start,
                        offset + end,
                        line[start:end],
                        _extract_patterns(line, start, end),
                    )
                )
        offset += len(line) + 1
    return mentions


def _find_spans(line: str) -> Iterator[tuple[str | None, int, int]]:
    matched_mask = bytearray(len(line))
    for kind, (pattern, is_valid) in PII_FORMATS.items():
        for match in pattern.finditer(line):
            if is_valid(match[0]):
                matched_mask[match.start() : match.end()] = b"\1" * len(match[0])
                yield kind, *match.span()
    for match in _CANDIDATE_PATTERN.finditer(line):
        start, end = match.span(match.lastindex)
        if end - start >= _MIN_CANDIDATE_LENGTH and 1 not in matched_mask[start:end]:
            yield None, start, end


def _extract_patterns(line: str, start: int, end: int) -> list[str]:
    """Return the value's word shape and its left and right context patterns, with ``{}`` as the value placeholder."""
    left_context = (
        re.sub("[0-9]", "9", line[max(0, start - _CONTEXT_CHARS) : start])
        .lower()
        .split()
    )
    right_context = (
        re.sub("[0-9]", "9", line[end : end + _CONTEXT_CHARS]).lower().split()
    )
    shape = re.sub("[0-9]", "9", re.sub(r"[^\W\d_]+", "a", line[start:end]))
    contexts = (
        [*left_context[-1:], "{}"],
        [*left_context[-2:], "{}"],
        ["{}", *right_context[:2]],
    )
    return sorted(
        {"{" + shape + "}", *(" ".join(words) for words in contexts if len(words) > 1)}
    )
