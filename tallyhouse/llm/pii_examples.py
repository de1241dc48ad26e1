"""Synthetic training examples for the default PII detector. All values are randomly generated."""

import random
import string
from collections.abc import Iterator

from tallyhouse.llm.pii_spans import (
    CUES,
    DOMAIN_ENDINGS,
    TOKEN_PREFIXES,
    Span,
    iban_remainder,
    passes_luhn,
)

Example = tuple[str, list[Span]]

# Template placeholders and the values they are sampled from. A ~ expands to a random word.
_ALPHABETS = {
    "#": string.digits,
    "N": "23456789",
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
    "<": string.ascii_uppercase,
    "$": DOMAIN_ENDINGS,
    "&": TOKEN_PREFIXES,
    "?": (
        "May",
        "März",
        "Oct.",
        "March",
        "agosto",
        "juillet",
        "February",
        "septiembre",
    ),
}
# Common formats that are distinctive enough to be labelled as PII in any context.
_DISTINCTIVE_FORMATS = {
    "email": [
        "~ [at] ~ [dot] ~",
        "~.~(at)~.$",
        "~é@~.$",
        "~##{at}~ dot $",
        "~.##@~#.~.$",
        "~ at ~ dot $",
        "~ dot ~ at ~ dot $",
        "~.~# at ~ dot ~ dot $",
    ],
    "ip": [
        "2001:%%%:%%%%:%%%%:%%%:%%%%:%%:%%%%",
        "2a%%:%%%%:%%::%%%",
        "fe80::%%%%:%%%%:%%%%",
    ],
    "card": [
        "4###############",
        "5### #### #### ####",
        "4###-####-####-####",
        "37## ###### #####",
    ],
    "phone": [
        "(N##) ###-####",
        "N##-###-####",
        "N##.###.####",
        "+1 (N##) ###-####",
        "+N# ## #### ####",
        "0N ## ## ## ##",
        "0N# #### ####",
    ],
    "national_id": ["N##-##-####"],
    "iban": [
        "DE00 #### #### #### #### ##",
        "GB00^^^^##############",
        "ES00 #### #### #### #### ####",
    ],
    "secret": [
        "AKIA" + "^" * 15 + "#",
        "&" + "*" * 19 + "#",
        "&" + "*" * 35 + "#",
        "&" + "*%#" * 12,
        ".".join(["eyJ" + "*" * 17, "eyJ" + "*" * 40, "*" * 43]),
    ],
}
# Formats that are labelled as PII only when preceded by a cue word.
_AMBIGUOUS_FORMATS = {
    "phone": [
        "N#########",
        "N##-####",
        "N## ### ####",
        "0N# #######",
        "0N# ########",
        "0N##/######",
        "(0N#) #######",
    ],
    "national_id": ["N########", "N## ## ####"],
    "birth_date": [
        "19##-0N-1#",
        "1#/0N/19##",
        "2#.0N.200#",
        "1# ? 19##",
        "N. ? 200#",
        "? 2#, 19##",
        "N de ? de 19##",
    ],
    "address": [
        "N## <~ Street",
        "1# <~ <~ Rd",
        "<~straße 1#",
        "N rue de la <~",
        "Calle <~ N#",
    ],
    "secret": ["%" * 32, "%" * 40, "%" * 64, "~##!", "~_~#"],
}
_NON_PII_FORMATS = [
    "N#:##:##",
    "N.##.###",
    "1# ### ###",
    "N ### ### ###",
    "N######.##",
    "N.##########",
    "19##-20##",
    "20## 20## 20##",
    "## # ### ## # ##",
    "978-#-###-#####-#",
    "16###########",
    "20##-0N-1# 1#:##",
    "1##.N#.1##.1##",
    "%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%",
    "https://~.org/~/~-~-####",
    "~_~_20##_~_v#",
    "~@N.#.##",
    "~ @ N.##",
    "~ at ~ dot ~",
    "~ dot ~ at ~ dot ~",
    "~::~",
    "~: ~~",
    '~ = "~~"',
]
# In lists and tables, a value is followed by another value or a plain number instead of words.
_NEXT_CELLS = ["", "", "N## ", "N.## "]
_TABULAR_SHARE = 0.3
# Pairs of (separator between the cue and the value, suffix after the value).
_CUE_DELIMITERS = [
    *((separator, "") for separator in (" ", ": ", ". ", "=", " on ", " number is ")),
    (' = "', '"'),
]


def generate_examples(count: int, seed: int = 0) -> Iterator[Example]:
    """Yield random sentences containing PII and hard negatives, with their ground-truth spans."""
    rng = random.Random(seed)
    for _ in range(count):
        text, spans = _random_words(rng, 0, 5), []
        for _ in range(rng.randint(1, 3)):
            prefix, kind, value, suffix = _random_mention(rng)
            text += prefix
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value + suffix + rng.choice([" ", " ", " ", ". ", ", ", "\n"])
            in_table = rng.random() < _TABULAR_SHARE
            text += (
                _fill_template(rng.choice(_NEXT_CELLS), rng)
                if in_table
                else _random_words(rng, 0, 7)
            )
        yield text, spans


def _random_mention(rng: random.Random) -> tuple[str, str | None, str, str]:
    """Return a random (prefix, kind, value, suffix), where kind is None for a non-PII value."""
    formats = rng.choice(
        [
            _DISTINCTIVE_FORMATS,
            _DISTINCTIVE_FORMATS,
            _AMBIGUOUS_FORMATS,
            _AMBIGUOUS_FORMATS,
            {"harmless": _NON_PII_FORMATS},
        ]
    )
    kind = rng.choice(list(formats))
    value = _fill_template(rng.choice(formats[kind]), rng)
    has_cue = rng.random() < 0.5
    is_pii = formats is _DISTINCTIVE_FORMATS or (
        formats is _AMBIGUOUS_FORMATS and has_cue
    )
    if kind in ("card", "iban"):
        valid_value = _with_check_digits(kind, value)
        value = valid_value if rng.random() < 0.7 else value
        is_pii = value == valid_value or has_cue
    if not has_cue and (is_pii or rng.random() < 0.6):
        return "", kind if is_pii else None, value, ""
    cue = rng.choice(CUES[kind if is_pii else "harmless"].split())
    separator, suffix = rng.choice(_CUE_DELIMITERS)
    prefix = rng.choice([cue, cue.title(), cue.upper()]) + separator
    return prefix, kind if is_pii else None, value, suffix


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))


def _random_words(rng: random.Random, min_words: int, max_words: int) -> str:
    return "".join(
        f"{_random_word(rng)} " for _ in range(rng.randint(min_words, max_words))
    )


def _fill_template(template: str, rng: random.Random) -> str:
    return "".join(
        _random_word(rng) if char == "~" else rng.choice(_ALPHABETS.get(char, char))
        for char in template
    )


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    payload = "".join(filter(str.isdigit, value[:-1]))
    return value[:-1] + next(
        digit for digit in string.digits if passes_luhn(payload + digit)
    )
