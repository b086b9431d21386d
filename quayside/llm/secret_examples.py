"""Synthetic labelled findings to bootstrap training when no triaged findings are available.

All values are randomly generated: none is, or ever was, a real credential.
"""

from __future__ import annotations

import random
import string
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quayside.llm.secret_candidates import DICTIONARY

_HEX = "0123456789abcdef"
_MIXED = string.ascii_letters + string.digits
_WORDS = sorted(DICTIONARY)

# (before, after) text pairs that surround credentials, benign opaque values, and values in prose.
_CREDENTIAL_CONTEXTS = (
    ("password=", ""),
    ("DB_PASSWORD: ", "\n"),
    ('token = "', '"'),
    ('"client_secret": "', '",'),
    ("export API_KEY='", "'\n"),
    ("postgres://app:", "@db/main"),
    ("Authorization: Bearer ", "\n"),
)
_BENIGN_CONTEXTS = (
    ("commit ", "\n"),
    ("sha256: ", ""),
    ('checksum = "', '"'),
    ("request id ", ""),
)
_PROSE_CONTEXTS = ((" ", " "), ("\n", "."))
_PRODUCTION_PATHS = ("", "", "", "crawl", "src/app.py", "config/prod.yml", ".env")
_EXAMPLE_PATHS = ("docs/setup.md", "tests/a.py")


def generate_synthetic_findings(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` findings for ``fit_secret_scanner``: half secrets, half hard negatives."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_ids = batch["id"].to_pylist()
            findings = [
                _generate_finding(random.Random(f"{seed} {n}"), n % 2 == 0)
                for n in row_ids
            ]
            yield pa.RecordBatch.from_pylist(findings)

    schema = "before string, value string, after string, path string, is_secret boolean"
    return spark.range(count, numPartitions=count // 50_000 + 1).mapInArrow(
        generate_batches, schema
    )


def _generate_finding(rng: random.Random, is_secret: bool) -> dict:
    value, contexts = rng.choice(
        _generate_credentials(rng) if is_secret else _generate_hard_negatives(rng)
    )
    before, after = rng.choice(contexts)
    prefix, suffix = (
        " ".join(rng.choices(_WORDS, k=rng.choice((0, 0, 3)))) for _ in range(2)
    )
    upweighted_paths = _PRODUCTION_PATHS if is_secret else _EXAMPLE_PATHS
    path = rng.choice(_PRODUCTION_PATHS + _EXAMPLE_PATHS + upweighted_paths)
    return {
        "before": f"{prefix} {before}",
        "value": value,
        "after": f"{after} {suffix}",
        "path": path,
        "is_secret": is_secret,
    }


def _random_string(
    rng: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def _generate_human_password(rng: random.Random) -> str:
    """Generate a password from a pseudo-word (optionally leetspeak), digits and an optional symbol."""
    vowels = _random_string(rng, "aeiou", 2, 4)
    syllables = (
        _random_string(rng, "bcdfghklmnprstvw", 1, 2) + vowel for vowel in vowels
    )
    word = rng.choice((str.lower, str.title))("".join(syllables))
    leet_word = word.replace(*rng.choice(("a4", "a@", "e3", "i1", "o0", "s$")))
    suffix = _random_string(rng, string.digits, 1, 4) + _random_string(
        rng, "!#&?", 0, 1
    )
    return rng.choice((word, leet_word)) + suffix


def _wrap_in_pem(rng: random.Random, body: str) -> str:
    label = rng.choice(("PRIVATE KEY", "RSA PRIVATE KEY", "PGP PRIVATE KEY BLOCK"))
    line_sep = rng.choice(("\n", r"\n"))
    return line_sep.join([f"-----BEGIN {label}-----", body, f"-----END {label}-----"])


def _generate_credentials(rng: random.Random) -> list[tuple[str, tuple]]:
    mixed_contexts = _CREDENTIAL_CONTEXTS + 3 * _PROSE_CONTEXTS
    prefix = rng.choice(("ghp_", "glpat-", "xoxb-", "sk_live_", "sk-", "AIza"))
    key = _random_string(rng, f"{_MIXED}+/", 64, 400)
    return [
        (
            "AKIA"
            + _random_string(rng, string.ascii_uppercase + string.digits, 16, 16),
            mixed_contexts,
        ),
        (
            prefix + _random_string(rng, rng.choice((_MIXED, _HEX)), 20, 48),
            mixed_contexts,
        ),
        (
            "eyJ" + ".".join(_random_string(rng, _MIXED, 17, 60) for _ in range(3)),
            mixed_contexts,
        ),
        (_wrap_in_pem(rng, key), mixed_contexts),
        (_random_string(rng, f"{_MIXED}+/", 32, 64), mixed_contexts),
        (_random_string(rng, _HEX, 12, 24), _CREDENTIAL_CONTEXTS),
        (_random_string(rng, _HEX, 24, 64), _CREDENTIAL_CONTEXTS),
        (_random_string(rng, _MIXED, 10, 40), _CREDENTIAL_CONTEXTS),
        (_random_string(rng, f"{_MIXED}!#$%&*?", 8, 20), _CREDENTIAL_CONTEXTS),
        (_generate_human_password(rng), _CREDENTIAL_CONTEXTS),
        (str(uuid.UUID(int=rng.getrandbits(128))), _CREDENTIAL_CONTEXTS),
    ]


def _generate_hard_negatives(rng: random.Random) -> list[tuple[str, tuple]]:
    words = rng.choices(_WORDS, k=rng.randint(2, 5))
    number = rng.randrange(3000)
    name = "_".join(words)
    non_secret_contexts = _BENIGN_CONTEXTS + 2 * _PROSE_CONTEXTS
    placeholder = rng.choice(("<{}>", "${{{}}}", "{{{{{}}}}}", "[{}]", "${}", "{}"))
    masked = rng.choice(("AKIA" + "X" * 16, "ghp_" + "x" * 36, "sk-" + "0" * 24))
    return [
        (placeholder.format(rng.choice((name, name.upper()))), _CREDENTIAL_CONTEXTS),
        (".".join(words) + rng.choice(("", "()", "[")), _CREDENTIAL_CONTEXTS),
        ("".join(words[: rng.randint(1, 2)]), _CREDENTIAL_CONTEXTS),
        (rng.choice("xX*0.") * rng.randint(6, 40), _CREDENTIAL_CONTEXTS),
        (
            rng.choice((_MIXED, "1234567890" * 3))[: rng.randint(6, 30)],
            _CREDENTIAL_CONTEXTS,
        ),
        (masked, _CREDENTIAL_CONTEXTS + _PROSE_CONTEXTS),
        (
            _wrap_in_pem(rng, rng.choice(("...", " ".join(words)))),
            _CREDENTIAL_CONTEXTS + 3 * _PROSE_CONTEXTS,
        ),
        (_random_string(rng, _HEX, 20, 64), non_secret_contexts),
        (_random_string(rng, string.digits, 20, 30), non_secret_contexts),
        (str(uuid.UUID(int=rng.getrandbits(128))), non_secret_contexts),
        (rng.choice("/-_").join([*words, str(number)]), non_secret_contexts),
        (
            "".join(map(rng.choice((str.title, str.lower)), words)) + str(number),
            non_secret_contexts,
        ),
    ]
