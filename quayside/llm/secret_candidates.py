"""Secret candidate detection and feature extraction for the random forest classifier."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Collection, Iterator
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

CONTEXT_CHARS = 48

# Common suffixes of credential names.
_CREDENTIAL = (
    r"passw(?:or)?d|passphrase|pwd|secret|token|credentials?|(?:api|access|[_-])key"
)

# Each rule captures the candidate in its only group. Earlier rules take precedence on overlap.
RULES = {
    # Allow header lines (as in encrypted keys) and escaped newlines (as in JSON).
    "private_key": (
        r"(-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
        r"[\w\s+/=\\:,.()]+(?:-[\w\s+/=\\:,.()]+)*"
        r"-----END [A-Z ]+-----)"
    ),
    "provider_token": (
        r"\b((?:AKIA|ASIA)[A-Z0-9]{16}"
        r"|(?:gh[pousr]_|github_pat_|glpat-|xox[abpr]-|[sr]k_live_|sk-|AIza)[\w-]{16,})"
    ),
    # Anchored to the start of a run of token characters to avoid quadratic time on long runs.
    "web_token": r"(?:^|[^\w-])(eyJ[\w-]{8,}\.[\w-]{8,}\.[\w-]{8,})",
    "url_password": r"://[^\s:/@]+:([^\s/@]{4,})@",
    "assignment": rf"""(?i:{_CREDENTIAL})["']?[ \t]*(?::=|=>|[=:])[ \t]*["']?([^\s"',;]{{6,}})""",
    "opaque_string": r"([A-Za-z0-9+/_-]{20,}=*)",
}
# Rules that identify a credential by its format alone.
_KNOWN_SECRET_KINDS = ("private_key", "provider_token", "web_token")
# All rules combined into a fast prefilter for whole texts. Opaque strings must contain a digit.
_ANY_RULE = "|".join(
    [
        *(pattern for kind, pattern in RULES.items() if kind != "opaque_string"),
        r"[0-9][A-Za-z0-9+/_-]{9}|[A-Za-z0-9+/_-]{10}[0-9]",
    ]
)

# Words that are common in placeholders and identifiers but not in random strings.
DICTIONARY = frozenset("""
    access account admin api app args array auth backup base bar buffer build cache change check
    client code config connection context count create current data database default delete demo
    dummy enter env environ error example fake field file foo form from get goes handler hash
    header here hidden host index input insert item key length list load local login main manager
    model name new next none null number object old option output page params pass password path
    placeholder private prompt public read redacted release replace report request required reset
    response result sample secret self server service session set settings store string system test
    text the this todo token true type undefined update user util value version with word your
    """.split())

# Context keywords that indicate a secret or a benign value, respectively.
_SECRET_CONTEXT = re.compile(rf"{_CREDENTIAL}|\bkey|bearer|auth|login", re.IGNORECASE)
_BENIGN_CONTEXT = re.compile(
    r"example|sample|dummy|placeholder"
    r"|commit|sha-?\d|md5|checksum|digest|uuid|etag|revision|\bid\b",
    re.IGNORECASE,
)
# File paths that typically contain dummy values or real secrets, respectively.
_EXAMPLE_PATH = re.compile(
    r"test|example|sample|fixture|mock|docs?/|readme|\.lock", re.IGNORECASE
)
_CONFIG_PATH = re.compile(
    r"\.env|config|settings|credential|secret|deploy|prod", re.IGNORECASE
)


class Candidate(NamedTuple):
    """A potential secret at ``text[start:end]``, matched by the rule ``kind``."""

    start: int
    end: int
    kind: str


def rows_with_candidates(texts: pa.Array) -> list[int]:
    """Prefilter texts in linear time, returning the indices to scan with ``find_candidates``."""
    return pc.indices_nonzero(pc.match_substring_regex(texts, _ANY_RULE)).to_pylist()


def find_candidates(text: str) -> list[Candidate]:
    """Return the non-overlapping secret candidates in a text, sorted by position."""
    candidates, covered = [], bytearray(len(text))
    for kind, pattern in RULES.items():
        for match in re.finditer(pattern, text, re.ASCII):
            start, end = match.span(1)
            lacks_required_digit = kind == "opaque_string" and not re.search(
                r"\d", match[1]
            )
            if not lacks_required_digit and 1 not in covered[start:end]:
                covered[start:end] = b"\1" * (end - start)
                candidates.append(Candidate(start, end, kind))
    return sorted(candidates)


def extract_context(text: str, candidate: Candidate) -> tuple[str, str, str]:
    """Return a candidate's preceding context, value and following context."""
    start, end, _ = candidate
    before = text[max(start - CONTEXT_CHARS, 0) : start]
    return before, text[start:end], text[end : end + CONTEXT_CHARS]


def extract_features(
    before: str, value: str, after: str, path: str, dictionary: Collection[str]
) -> list[float]:
    """Compute length, character, transition, dictionary coverage, path and context features."""
    size = max(len(value), 1)
    classes = [_character_class(character) for character in value]
    deltas = [abs(ord(left) - ord(right)) for left, right in pairwise(value)]
    entropy = -sum(
        count / size * math.log2(count / size) for count in Counter(value).values()
    )
    features = [
        len(value),
        entropy,
        entropy / math.log2(size + 1),
        *(classes.count(kind) / size for kind in range(4)),
        sum(character in "0123456789abcdefABCDEF" for character in value) / size,
        sum(character in "/_-." for character in value) / size,
        any(character in "<>{}[]()" for character in value),
        any(re.match(RULES[kind], value, re.ASCII) for kind in _KNOWN_SECRET_KINDS),
        sum(left != right for left, right in pairwise(classes)) / size,
        deltas.count(0) / size,
        deltas.count(1) / size,
        sum(map(len, _dictionary_words(value.lower(), dictionary))) / size,
        bool(_EXAMPLE_PATH.search(path)),
        bool(_CONFIG_PATH.search(path)),
        _distance_to_last_match(_SECRET_CONTEXT, before),
        _distance_to_last_match(_BENIGN_CONTEXT, before),
        before.rstrip(" \t\"'").endswith(("=", ":", "=>")),
        bool(_BENIGN_CONTEXT.search(after)),
        after.startswith("@"),
    ]
    return [float(feature) for feature in features]


def _character_class(character: str) -> int:
    return character.islower() + 2 * character.isupper() + 3 * character.isdigit()


def _distance_to_last_match(pattern: re.Pattern, before: str) -> int:
    distances = (len(before) - match.end() for match in pattern.finditer(before))
    return min(distances, default=CONTEXT_CHARS)


def _dictionary_words(value: str, dictionary: Collection[str]) -> Iterator[str]:
    """Yield dictionary words of 3 to 12 letters by greedy left-to-right longest match."""
    for letters in re.findall(r"[^\W\d_]{3,}", value):
        pos = 0
        while pos < len(letters):
            prefixes = (
                letters[pos:end]
                for end in range(min(pos + 12, len(letters)), pos + 2, -1)
            )
            word = next((prefix for prefix in prefixes if prefix in dictionary), "")
            pos += len(word) or 1
            yield word
