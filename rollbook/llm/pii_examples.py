"""Generate synthetic labelled sentences to train a PII detector without real annotations.

All values are randomly generated, not taken from real people. Each sentence contains either PII or
a hard negative, such as an order number or a checksum, with or without a context keyword.
Some contain two adjacent values, which the strict patterns mistake for one overlong number.
"""

import string
from collections.abc import Iterator
from random import Random

from rollbook.llm.pii_spans import (
    CONTEXT_KEYWORDS,
    extract_digits,
    iban_remainder,
    passes_luhn,
)

# Each wildcard in a template is replaced with a random character from its set.
_WILDCARDS = {
    "#": string.digits,
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase + string.digits,
    "%": string.digits + "abcdef",
    "*": string.ascii_letters + string.digits,
}
# Each row is (context keyword category, probability of a preceding keyword, value templates).
_PII_TEMPLATES = (
    (
        "mail",
        0.4,
        ["~~~~~ [at] ~~~~~~ [dot] com", "~~~.~~~~(at)~~~~.org", "~~~~## @ ~~~~~.net"],
    ),
    (
        "mail",
        0.4,
        ["~~~~ at ~~~~~~~ dot de", "~é~~@~~~ü~.fr", "~~~~~~[at]~~~.~~~~.edu"],
    ),
    (
        "phone",
        0.4,
        ["(###) ###-####", "###-###-####", "###.###.####", "0# ## ## ## ##"],
    ),
    (
        "phone",
        0.6,
        ["0## #### ####", "0###/#######", "(0##) #######", "00## ### ######"],
    ),
    (
        "phone",
        0.2,
        ["+# (###) ###-####", "+## ## #### ####", "+#-###-###-####", "+" + "#" * 11],
    ),
    ("phone", 1.0, ["#" * 10, "###-####", "### ### ###"]),
    (
        "payment",
        0.4,
        ["#" * 16, "#### #### #### ####", "####-####-####-####", "3### ###### #####"],
    ),
    ("payment", 1.0, ["3" + "#" * 14, "4" + "#" * 12]),
    (
        "payment",
        0.4,
        ["DE00 #### #### #### #### ##", "GB00^^^^" + "#" * 14, "ES00" + " ####" * 5],
    ),
    ("person", 0.5, ["###-##-####"]),
    ("person", 1.0, ["#" * 9, "### ## ####"]),
    (
        "network",
        0.3,
        ["2" + "%%%:%" * 7 + "%%%", "2%%%:%%%::%%%%:%%", "%%:%%:%%:%%:%%:%%"],
    ),
    (
        "secret",
        1.0,
        ["%" * 18, "%" * 32, "%" * 40, "*" * 12, "*" * 28, "~~~~~~##!", "~~~~~~#"],
    ),
    ("secret", 0.2, ["AKIA" + "^" * 15 + "#", "ghp_#" + "*" * 35, "sk-#" + "*" * 31]),
)
_NON_PII_TEMPLATES = (
    (
        "goods",
        1.0,
        ["#" * 16, "####-####-####-####", "###-###-####", "###-##-####", "###-####"],
    ),
    ("goods", 0.4, ["#" * length for length in (7, 8, 9, 10, 11, 12, 13, 14, 18, 19)]),
    ("goods", 0.5, ["978-#-##-######-#", "1Z" + "^" * 18, "RB##" + "^" * 12]),
    (
        "software",
        0.6,
        ["%" * 32, "%" * 40, "%" * 64, "%%%%%%%%-%%%%-4%%%-%%%%-" + "%" * 12],
    ),
    (
        "software",
        0.5,
        ["##.#.####.###", "#.##.####", "~~~~~_~~~~~~_v#_~~~~~~~~", "~~~~@#.##.##"],
    ),
    (
        "figure",
        0.3,
        ["20##-0#-1#", "1#.0#.19##", "0#/2#/20##", "19##-20##", "20##-0#-2# 1#:3#:0#"],
    ),
    (
        "figure",
        0.3,
        ["# ### ###", "##.###.###", "### ### ###", "#.########", "0." + "#" * 16],
    ),
    (
        "figure",
        0.2,
        ["## ## ## ##", "# # ## # ## ##", "1#:2#:3#", "19## 19## 20## 20##"],
    ),
    ("figure", 0.0, ["https://~~~~~.org/~~~~/####", "~~~~-~~~~~~-~~~~~-####"]),
    ("figure", 0.0, ["~~~~: ~~~~~~~~", '~~~~~="~~~~~~~"', "~~=######"]),
    (
        "figure",
        0.0,
        ["(~~~~~ at ~~~~~~.com)", "# ~~~~ at ~~~~.~~~~~", "~~~~~ @~~~~~~.~~~~~"],
    ),
    (
        "secret",
        1.0,
        ["required", "expired", "nothing", "example", "changed", "unknown"],
    ),
)
_CONNECTORS = (" ", ": ", " is ", " number ", "=", " = ")


def _fill_template(template: str, rng: Random) -> str:
    return "".join(rng.choice(_WILDCARDS.get(char, char)) for char in template)


def _with_check_digits(value: str, rng: Random) -> str:
    """Set valid IBAN or Luhn check digits, leaving some card numbers as is to simulate typos."""
    if value[0].isalpha():
        return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    candidates = (value[:-1] + digit for digit in string.digits)
    valid = next(
        candidate for candidate in candidates if passes_luhn(extract_digits(candidate))
    )
    return valid if rng.random() < 0.7 else value


def _generate_filler(rng: Random) -> str:
    return " ".join(
        _fill_template("~" * rng.randint(1, 9), rng) for _ in range(rng.randint(0, 5))
    )


def _generate_value(category: str, templates: list[str], rng: Random) -> str:
    value = _fill_template(rng.choice(templates), rng)
    return _with_check_digits(value, rng) if category == "payment" else value


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Yield ``count`` sentences, each with the ``(start, end)`` offsets of any PII it contains."""
    rng = Random(seed)
    unambiguous_templates = [row for row in _PII_TEMPLATES if row[1] < 0.5]
    for _ in range(count):
        is_pii = rng.random() < 0.5
        category, keyword_probability, templates = rng.choice(
            _PII_TEMPLATES if is_pii else _NON_PII_TEMPLATES
        )
        values = [_generate_value(category, templates, rng)]
        text = f"{_generate_filler(rng)} "
        quote = ""
        spans = []
        if rng.random() < keyword_probability:
            keyword = rng.choice(CONTEXT_KEYWORDS[category].split())
            quote = rng.choice(["", "", '"'])
            text += (
                rng.choice([keyword, keyword.title(), keyword.upper()])
                + rng.choice(_CONNECTORS)
                + quote
            )
        if is_pii and rng.random() < 0.3:
            category, _, templates = rng.choice(unambiguous_templates)
            values.append(_generate_value(category, templates, rng))
        for value in values:
            spans.append((len(text), len(text) + len(value)))
            text += f"{value} "
        suffix = quote + rng.choice([" ", " ", ", ", "; "]) + _generate_filler(rng)
        yield text[:-1] + suffix, spans if is_pii else []
