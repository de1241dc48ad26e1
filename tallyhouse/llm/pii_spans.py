"""PII span matching: strict base rules, permissive candidate patterns and feature extraction."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "birth_date", "secret", "address")


class Span(NamedTuple):
    """A text span from `start` (inclusive) to `end` (exclusive), in code points."""

    kind: str
    start: int
    end: int


# A trailing alternative consumes runs where no match can start, keeping the search linear.
_BASE_PATTERNS = {
    "email": re.compile(
        r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
    ),
    "ip": re.compile(r"([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+)|[0-9]+"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])+)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}
_AT = r"(?: ?@ ?| ?[\[({](?i:at)[\])}] ?)"
_DOT = r"(?:\.| ?[\[({](?i:dot)[\])}] ?| dot )"
# Month names in English, German, French and Spanish. Shared names are listed once.
_MONTHS = """
    january february march april may june july august september october november december
    januar februar märz mai juni juli oktober dezember
    janvier février mars avril juin juillet août septembre octobre novembre décembre
    enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre
""".split()
_MONTH = "(?i:{})".format(
    "|".join([*_MONTHS, *(rf"{name[:3]}\.?" for name in _MONTHS[:12])])
)
_DAY = r"[0-9]{1,2}(?:st|nd|rd|th|er|\.)?"
_NAME = r"[A-ZÀ-Ý][\w'-]{1,30}"
_NAMES = rf"{_NAME}(?: {_NAME}){{0,2}}"
_HOUSE = r"[0-9]{1,5}[A-Za-z]?"
_STREET_PARTICLE = r"(?:de la |de l'|del |des |de |du )?"
# Street name and house number patterns for the same four languages.
_STREETS = (
    rf"{_HOUSE} {_NAMES} (?:Avenue|Ave|Boulevard|Blvd|Court|Drive|Lane|Road|Rd|Street|St|Way)",
    rf"{_NAME} ?(?i:allee|gasse|platz|straße|strasse|str\.|weg) {_HOUSE}",
    rf"{_HOUSE},? (?i:avenue|boulevard|chemin|place|rue) {_STREET_PARTICLE}{_NAMES}",
    rf"(?i:avenida|calle|paseo|plaza) {_STREET_PARTICLE}{_NAMES},? {_HOUSE}",
)
_CANDIDATE_PATTERNS = (
    (
        "email",
        re.compile(
            rf"(?<![\w.%+-])[\w.%+-]{{1,64}}{_AT}[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{1,5}}"
        ),
    ),
    (
        "email",
        re.compile(
            rf"(?<![\w.%+-])[\w%+-]{{1,64}}(?:{_DOT}[\w%+-]{{1,64}}){{0,3}} at "
            rf"(?:[\w-]{{1,63}}{_DOT}){{0,3}}[\w-]{{1,63}} dot [a-z]{{2,24}}\b"
        ),
    ),
    (
        "ip",
        re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"),
    ),
    (
        "iban",
        re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
    ),
    ("birth_date", re.compile(r"\b[0-9]{1,4}[-./][0-9]{1,2}[-./][0-9]{2,4}\b")),
    (
        "birth_date",
        re.compile(
            rf"\b(?:{_DAY} (?:de |of )?{_MONTH}|{_MONTH} {_DAY}),? (?:de )?[0-9]{{4}}\b"
        ),
    ),
    *(("address", re.compile(rf"\b{street}\b")) for street in _STREETS),
    ("secret", re.compile(r"(?<![\w-])eyJ[\w-]{8,}\.[\w-]{8,}\.[\w-]{8,}")),
    (
        "secret",
        re.compile(r"(?<![\w+/-])(?=[A-Za-z_+/-]*[0-9])[A-Za-z0-9_+/-]{16,}={0,2}"),
    ),
    ("secret", re.compile(r"""(?<=[=:]) ?["']?([^\s"',;]{6,200})(?<!\.)""")),
    (
        "secret",
        re.compile(
            r"""(?<!\S)(?=[^\s0-9=]{1,30}[0-9])[A-Za-z][^\s"',;=]{5,31}(?<!\.)"""
        ),
    ),
)
# Allowed digit counts for each numeric PII kind.
_DIGIT_COUNTS_BY_KIND = {
    "card": range(12, 20),
    "phone": range(7, 16),
    "national_id": range(9, 10),
}
_NUMBER_GROUP = re.compile(r"\+?\(?([0-9]+)\)?")
_MAX_NUMBER_GROUPS = 7
# Spans never cross lines, and every span contains or is preceded by one of these markers.
_PREFILTER_PATTERN = re.compile(r"[0-9@=:\[({]| dot ")

# Context words that indicate a PII kind or, for "harmless", a likely false positive.
CUES = {
    "email": "contact correo courriel email mail write",
    "ip": "address client host ip login server",
    "card": "amex card carte credit karte mastercard paid tarjeta visa",
    "phone": "call cell dial fax mobile phone tel telefon telephone teléfono téléphone",
    "national_id": "social ssn taxpayer",
    "iban": "account bank compte cuenta iban konto transfer",
    "birth_date": "birth birthday born dob geboren nacido né née",
    "secret": "apikey auth bearer credential key passwd password passwort pwd secret token",
    "address": "address adresse anschrift dirección habite home live lives resides vive wohnt",
    "harmless": "build checksum commit invoice isbn order part price ref serial sha total version",
}
# Common top-level domains and vendor-specific access token prefixes.
DOMAIN_ENDINGS = (
    "com",
    "de",
    "edu",
    "es",
    "eu",
    "fr",
    "gov",
    "info",
    "io",
    "net",
    "org",
    "uk",
)
TOKEN_PREFIXES = (
    "AIza",
    "AKIA",
    "eyJ",
    "gho_",
    "ghp_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
)
_CUE_WORDS = [frozenset(words.split()) for words in CUES.values()]
_LETTERS = re.compile(r"[^\W\d_]+")
_DIGIT_RUN = re.compile(r"[0-9]+")
_CONTEXT_CHARS = 40


def passes_luhn(digits: str) -> bool:
    """Return whether `digits` passes the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the ISO 7064 mod-97 remainder, which is 1 for a valid IBAN."""
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def find_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    """Yield (start, end) for each line that could match a base rule or candidate pattern."""
    end = 0
    while match := _PREFILTER_PATTERN.search(text, end):
        start = text.rfind("\n", end, match.start()) + 1
        end = text.find("\n", match.end())
        end = len(text) if end < 0 else end
        yield start, end


def find_base_spans(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield each base rule's leftmost non-overlapping matches in a line, skipping invalid ones."""
    for kind, pattern in _BASE_PATTERNS.items():
        if kind != "email" or text.find("@", start, end) >= 0:
            for match in pattern.finditer(text, start, end):
                if match[1] and _is_valid(kind, match[1]):
                    yield Span(kind, *match.span())


def _is_valid(kind: str, value: str) -> bool:
    digit_runs = _DIGIT_RUN.findall(value)
    digits = "".join(digit_runs)
    if kind == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in digit_runs)
    if kind == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    return kind != "phone" or 9 <= len(digits) <= 15


def find_candidate_spans(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield all spans in a line that loosely match a PII format. Spans may overlap."""
    for kind, pattern in _CANDIDATE_PATTERNS:
        for match in pattern.finditer(text, start, end):
            yield Span(kind, *match.span(pattern.groups))
    groups = []
    for group in _NUMBER_GROUP.finditer(text, start, end):
        is_adjacent = groups and text[groups[-1].end() : group.start()] in (
            "",
            " ",
            "-",
            ".",
            "/",
        )
        groups = [*groups[1 - _MAX_NUMBER_GROUPS :], group] if is_adjacent else [group]
        n_digits = 0
        for first_group in reversed(groups):
            n_digits += len(first_group[1])
            kinds = (
                kind
                for kind, lengths in _DIGIT_COUNTS_BY_KIND.items()
                if n_digits in lengths
            )
            yield from (Span(kind, first_group.start(), group.end(1)) for kind in kinds)


def features(text: str, span: Span) -> list[float]:
    """Build a feature vector from a span's format and surrounding context."""
    value = text[span.start : span.end]
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + 2]
    return [
        *_format_features(span.kind, value),
        *_context_features(span.kind, before, after),
    ]


def _format_features(kind: str, value: str) -> list[float]:
    digit_runs = _DIGIT_RUN.findall(value)
    char_counts = Counter(value)
    digits = "".join(digit_runs)
    run_lengths = [len(run) for run in digit_runs] or [0]
    char_probs = [count / len(value) for count in char_counts.values()]
    return [
        *(kind == other for other in KINDS),
        len(value),
        len(digits),
        len(digit_runs),
        *(run_lengths + [0, 0])[:3],
        run_lengths[-1],
        min(run_lengths),
        max(run_lengths),
        int(digits[:1] or -1),
        _passes_format_check(kind, value, digits),
        value[0] in "+(",
        value[-1].isalpha(),
        *(
            sum(map(predicate, value)) / len(value)
            for predicate in (str.isdigit, str.isupper, str.islower)
        ),
        *(char_counts[char] for char in " -.:/("),
        "::" in value,
        -sum(prob * math.log2(prob) for prob in char_probs),
    ]


def _passes_format_check(kind: str, value: str, digits: str) -> bool:
    """Return whether a value has the checksum, top-level domain or prefix expected for its kind."""
    if kind == "card":
        return passes_luhn(digits)
    if kind == "iban":
        return iban_remainder(value) == 1
    if kind == "email":
        return any(
            word in DOMAIN_ENDINGS for word in _LETTERS.findall(value.lower())[-1:]
        )
    return kind == "secret" and value.startswith(TOKEN_PREFIXES)


def _context_features(kind: str, before: str, after: str) -> list[float]:
    nearest_words = _LETTERS.findall(before.lower())[:-5:-1]

    def score_proximity(cues: frozenset[str]) -> int:
        return next((4 - i for i, word in enumerate(nearest_words) if word in cues), 0)

    cue_scores = [score_proximity(cues) for cues in _CUE_WORDS]
    return [
        cue_scores[KINDS.index(kind)],
        cue_scores[-1],
        before[-1:].isalnum(),
        after[:1].isalnum(),
        before[-2:].rstrip(" ")[-1:] in tuple("0123456789)-./+"),
        after[1:].isdigit() and after[0] != " ",
        after[1:].isdigit(),
        before.endswith(("'", '"')),
        before.rstrip("\"' ").endswith(("=", ":")),
    ]
