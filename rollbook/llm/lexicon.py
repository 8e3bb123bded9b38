"""Match lexicon terms in possibly obfuscated text with a single Aho-Corasick pass."""

import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable

import ahocorasick

# Cyrillic letters, Greek letters and digits, each followed by the Latin letter it resembles.
_HOMOGLYPHS = (
    "аa вb еe кk мm нh оo рp сc тt уy хx іi јj ѕs ԁd "
    "αa βb εe ηn ιi κk μm νv οo ρp τt υu χx ωw "
    "0o 3e 4a 5s 7t 8b 9g"
)
# The digit 1 resembles both i and l, so it is left unchanged and matches either.
_I_OR_L_PLACEHOLDER = "1"
_SYMBOL_SUBSTITUTIONS = {
    "@": "a",
    "$": "s",
    "!": _I_OR_L_PLACEHOLDER,
    "|": _I_OR_L_PLACEHOLDER,
}
# Symbols are treated as letters only before or inside a word, and digits only next to a letter.
_OBFUSCATION_PATTERN = re.compile(
    r"[@$](?=[@$]?\w)|[!|](?<=\w.)(?=\w)|[0-9](?<![\w@$].)[0-9]*+(?!\w)"
)


class _NormalizationTable(dict):
    """A lazily populated translation table for ``str.translate``."""

    def __missing__(self, code: int) -> str:
        category = unicodedata.category(chr(code))
        self[code] = (
            "" if category == "Cf" else chr(code) if category[0] in "LMN" else " "
        )
        return self[code]


_NORMALIZATION_TABLE = _NormalizationTable(
    {ord(glyph): latin for glyph, latin in _HOMOGLYPHS.split()}
)


def fold(text: str) -> list[str]:
    """Split text into lowercase words, removing invisible characters and replacing homoglyphs."""
    normalized = unicodedata.normalize("NFKC", text).lower()
    deobfuscated = _OBFUSCATION_PATTERN.sub(
        lambda match: _SYMBOL_SUBSTITUTIONS.get(match[0], " "), normalized
    )
    return deobfuscated.translate(_NORMALIZATION_TABLE).split()


def _to_skeleton(normalized: str) -> str:
    return normalized.replace("l", "i").replace(_I_OR_L_PLACEHOLDER, "i")


def _matches_spelling(candidate: str, pattern: str) -> bool:
    """Check that a skeleton match equals the pattern, apart from any i/l placeholders."""
    return all(
        char in (expected, _I_OR_L_PLACEHOLDER)
        for char, expected in zip(candidate, pattern)
    )


class TermMatcher:
    """Match terms as whole words or phrases, or as prefixes if they end in ``*``.

    A match that starts inside an exception phrase, such as "trash" in "trash can", is ignored.
    """

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str] = ()):
        entries = defaultdict(list)
        for phrase, term in [
            *((term, term) for term in terms),
            *((e, None) for e in exceptions),
        ]:
            if words := fold(phrase):
                pattern = f" {' '.join(words)}{'' if phrase.endswith('*') else ' '}"
                entries[_to_skeleton(pattern)].append((pattern, term))
        self._automaton = ahocorasick.Automaton()
        for skeleton, patterns in entries.items():
            self._automaton.add_word(skeleton, patterns)
        self._automaton.make_automaton()

    def count(self, words: list[str]) -> Counter:
        """Count each term in normalized words, keeping only the longest match at each position."""
        text = f" {' '.join(words)} "
        longest = {}
        excluded = set()
        for last, patterns in (
            self._automaton.iter(_to_skeleton(text)) if self._automaton else ()
        ):
            for pattern, term in patterns:
                start = last + 1 - len(pattern)
                if not _matches_spelling(text[start : last + 1], pattern):
                    continue
                if term is None:
                    excluded.update(range(start, last))
                else:
                    longest[start] = term
        return Counter(term for start, term in longest.items() if start not in excluded)
