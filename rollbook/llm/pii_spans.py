"""Find strict PII matches and candidate spans in text, and extract features for classification."""

import re
from collections.abc import Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the mod-97 checksum remainder, which is 1 for a valid IBAN."""
    normalized = re.sub("[^0-9A-Z]", "", value)[:34]
    return (
        int(
            "".join(str(int(char, 36)) for char in normalized[4:] + normalized[:4]) or 0
        )
        % 97
    )


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


# Formats always treated as PII, as (pattern, validator) pairs. The first two patterns also match a
# bare prefix, which the validator then rejects. Otherwise the regex engine would rescan a long run
# from each of its characters.
_STRICT_RULES = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        lambda value: "@" in value,
    ),
    "ip": (re.compile(r"[0-9]++(?:(?:\.[0-9]++){3})?"), _is_ip),
    "card": (
        re.compile(r"[0-9](?:[ -]?[0-9])++"),
        lambda value: 16 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}
STRICT_KINDS = tuple(_STRICT_RULES)

_AT = r"(?: ?[\[(](?i:at)[\])] ?| ?@ ?| (?i:at) )"
_DOT = r"(?: ?[\[(](?i:dot)[\])] ?| (?i:dot) |\.)"
_DOMAIN = rf"[\w-]{{1,63}}+(?:{_DOT}[\w-]{{2,63}}){{1,4}}"
# High-recall patterns; the classifier filters out false positives. Group 1 captures the span.
_CANDIDATE_PATTERNS = (
    ("mailbox", rf"(?<![\w.%+-])([\w.%+-]{{1,64}}+{_AT}{_DOMAIN})"),
    ("telephone", r"(?<![\w+(])(\+?\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,14})(?![0-9])"),
    (
        "telephone",
        r"(?<![\w+(])((?:\+\d{1,3} ?)?\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4})(?!\d)",
    ),
    ("account", r"(?<!\d)(?=(\d{13,19}|\d{4}([ .-])\d{4,6}(?:\2\d{4,5}){1,2})(?!\d))"),
    ("iban", r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b"),
    ("ssn", r"(?<![0-9])([0-9]{3}([ -]?)[0-9]{2}\2[0-9]{4})(?![0-9])"),
    ("host", r"(?<![\w:])((?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4})(?![\w:])"),
    ("password", r"""[:=] ?["']?([^\s"',;]{6,256})"""),
    ("key", r"(?<![\w-])(?=[\w-]{0,256}?[0-9])([A-Za-z0-9_-]{20,256}+)(?![\w-])"),
)
_CANDIDATE_REGEXES = [
    (kind, re.compile(pattern)) for kind, pattern in _CANDIDATE_PATTERNS
]
# Every match contains one of these markers and stays on one line, so other lines can be skipped.
PREFILTER_PATTERN = r"[0-9@:=\[(]| dot | DOT "
_PREFILTER_REGEX = re.compile(PREFILTER_PATTERN)

# Keywords that indicate the category of the value that follows.
CONTEXT_KEYWORDS = {
    "mail": "mail email contact write reach correo courriel kontakt",
    "phone": "phone tel telephone mobile cell fax call dial telefon teléfono téléphone",
    "payment": "card visa mastercard amex credit debit iban account karte konto tarjeta carte",
    "person": "ssn social security taxpayer",
    "network": "ip ipv6 host client address mac",
    "secret": "password passwd pwd secret token key bearer passwort contraseña",
    "goods": "order invoice tracking serial isbn sku ticket item reference part",
    "software": "version build commit checksum sha256 md5 hash uuid revision",
    "figure": "total price population date time timestamp score pages",
}
_CONTEXT_KEYWORD_SETS = [
    frozenset(words.split()) for words in CONTEXT_KEYWORDS.values()
]
_CONTEXT_CHARS = 32
_SHAPE_REGEXES = [
    re.compile(pattern)
    for pattern in (
        r"(?:19|20)\d\d[./-][01]?\d[./-][0-3]?\d\b|\b[0-3]?\d[./-][0-3]?\d[./-](?:19|20)\d\d",
        r"^(?:(?:1[5-9]|20)\d\d\b[ -]*)+$",
        r"^\d{1,3}(?:[ .]\d{3})+$",
        r"^\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}$",
        r"^\(?[0+]",
        r"(?i)\bdot\b",
        r"(?i)\b(?:com|org|net|edu|gov|[a-z]{2})$",
        r"^(?:AKIA|ASIA|gh[pousr]_|sk[-_]|xox[abp]-|AIza)",
    )
]


def _iter_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    while match := _PREFILTER_REGEX.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.start())
        end = len(text) if end < 0 else end
        yield start, end


def find_strict_spans(text: str) -> list[Span]:
    """Return the leftmost, non-overlapping matches of each strict rule that pass its validator."""
    lines = list(_iter_candidate_lines(text))
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _STRICT_RULES.items()
        for line in lines
        for match in pattern.finditer(text, *line)
        if is_valid(match[0])
    ]


def find_candidate_spans(text: str) -> list[Span]:
    """Return the sorted, deduplicated matches of the candidate patterns. Spans may overlap."""
    candidates = {
        Span(kind, *match.span(1))
        for line in _iter_candidate_lines(text)
        for kind, pattern in _CANDIDATE_REGEXES
        for match in pattern.finditer(text, *line)
    }
    return sorted(candidates)


def extract_span_features(text: str, span: Span) -> list[float]:
    """Return a feature vector describing the span's kind, format and surrounding context."""
    value = text[span.start : span.end]
    digits = extract_digits(text[span.start : span.end])
    before = text[max(0, span.start - _CONTEXT_CHARS) : span.start]
    after = text[span.end : span.end + 2]
    group_lengths = [len(group) for group in re.findall(r"[^\W_]+", value)] or [0]
    context_words = re.findall(r"[^\W_]+", before.lower())
    return [
        *(span.kind == kind for kind in dict(_CANDIDATE_PATTERNS)),
        len(value),
        len(digits),
        len(digits) / len(value),
        sum(map(str.isupper, value)) / len(value),
        sum(char not in "0123456789abcdefABCDEF:-" for char in value),
        *(value.count(char) for char in " .-:/([@"),
        *(len(group_lengths), min(group_lengths), max(group_lengths)),
        passes_luhn(digits),
        iban_remainder(value) == 1,
        *(bool(shape.search(value)) for shape in _SHAPE_REGEXES),
        *(
            not keywords.isdisjoint(context_words[-window:])
            for keywords in _CONTEXT_KEYWORD_SETS
            for window in (1, 3)
        ),
        before[-1:].isalnum() or after[:1].isalnum(),
        bool(re.search(r"[0-9].$", before) or re.match(r".[0-9]", after)),
        before.endswith(("/", "#", "$", ".", "-")),
    ]
