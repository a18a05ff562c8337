"""Normalise obfuscated identifiers in text while tracking the original character offsets.

Each rewrite rule replaces the matches of one pattern and records its edits. Applied in sequence,
the rules normalise homoglyphs, spelled-out digits and obfuscated "at" and "dot" signs. Spans in the
result are mapped back to the original text by applying the alignments in reverse order.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass

from firsttry.operators.in_task import register_pickle_by_value

# Map Cyrillic and Greek letters to their Latin look-alikes.
HOMOGLYPHS = dict(
    zip(
        "аеіјорсухѕԁАВЕІЈКМНОРСТХЅαικνορτυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
        "aeijopcyxsdABEIJKMHOPCTXSaikvoptuABEZHIKMNOPTYX",
        strict=True,
    )
)
DIGIT_WORDS = "zero one two three four five six seven eight nine".split()
WORD_TO_DIGIT = {word: str(digit) for digit, word in enumerate(DIGIT_WORDS)} | {
    "oh": "0"
}
LETTER_TO_DIGIT = str.maketrans("OoIl", "0011")
REPEAT_COUNTS = {None: 1, "double": 2, "triple": 3}

_DIGIT_WORD_PATTERN = "|".join(WORD_TO_DIGIT)
_DOMAIN_LABEL_PATTERN = "[A-Za-z0-9-]{1,63}"


def _build_bracketed_pattern(inner_pattern: str) -> str:
    return rf" ?[\[({{<] ?(?i:{inner_pattern}) ?[\])}}>] ?"


@dataclass(frozen=True)
class Alignment:
    """Ordered edits from one rewrite, as ``(start, end, source_start, source_end)`` tuples."""

    edits: list[tuple[int, int, int, int]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span in the rewritten text to its span in the source text."""
        return self._source_of(start)[0], self._source_of(end - 1)[1]

    def _source_of(self, position: int) -> tuple[int, int]:
        index = bisect_right(self.edits, position, key=lambda edit: edit[0])
        _, end, source_start, source_end = (
            self.edits[index - 1] if index else (0, 0, 0, 0)
        )
        if position < end:
            return source_start, source_end
        return source_end + position - end, source_end + position - end + 1


@dataclass(frozen=True)
class RewriteRule:
    """A regex substitution that records the offsets of each replacement."""

    pattern: str
    replacement: str | Callable[[re.Match], str]

    def apply(self, text: str) -> tuple[str, Alignment]:
        edits, length_delta = [], 0

        def replace_and_record(match: re.Match) -> str:
            nonlocal length_delta
            new_text = (
                self.replacement(match)
                if callable(self.replacement)
                else self.replacement
            )
            start = match.start() + length_delta
            edits.append((start, start + len(new_text), *match.span()))
            length_delta += len(new_text) - len(match[0])
            return new_text

        return re.sub(
            self.pattern, replace_and_record, text, flags=re.ASCII
        ), Alignment(edits)


def _words_to_digits(match: re.Match) -> str:
    repeat, word = (group and group.lower() for group in match.groups())
    return WORD_TO_DIGIT[word] * REPEAT_COUNTS[repeat]


_DOT_PATTERN = (
    rf"{_build_bracketed_pattern(r'dot|\.')}|(?<=[A-Za-z0-9]) (?i:dot) (?=[A-Za-z0-9])"
)
REWRITE_RULES = (
    # Collapse "five five double five" and "five-five" to digits; keep adjacent numerals separate.
    RewriteRule(
        rf"(?i)\b(?:(double|triple) )?({_DIGIT_WORD_PATTERN})\b(?:,?[ -](?=(?:double|triple|{_DIGIT_WORD_PATTERN})\b))?",
        _words_to_digits,
    ),
    RewriteRule(
        r"(?<=[0-9])[OoIl]{1,3}(?=[0-9])",
        lambda match: match[0].translate(LETTER_TO_DIGIT),
    ),
    RewriteRule(r"(?i)\bplus ?(?=[0-9])", "+"),
    RewriteRule(rf"{_build_bracketed_pattern('at|@')}| @ ", "@"),
    # Treat a plain "at" as prose unless an obfuscated dot follows or a username precedes it.
    RewriteRule(
        rf" (?i:at) (?=(?:{_DOMAIN_LABEL_PATTERN}\.){{0,4}}{_DOMAIN_LABEL_PATTERN}(?:{_DOT_PATTERN}))",
        "@",
    ),
    RewriteRule(
        rf" (?:(?<=[0-9] )at|(?<=[a-z0-9] )AT) (?=[a-z]{_DOMAIN_LABEL_PATTERN}\.[a-z]{{2}})",
        "@",
    ),
    RewriteRule(_DOT_PATTERN, "."),
)


def normalise_character(char: str) -> str:
    """Return the ASCII equivalent, an empty string if invisible, or the character unchanged."""
    category = unicodedata.category(char)
    if category in ("Cf", "Pd"):
        return "" if category == "Cf" else "-"
    if char.isdigit():
        return str(unicodedata.digit(char))
    normalised = "." if char == "。" else unicodedata.normalize("NFKC", char)
    return normalised if normalised.isascii() else HOMOGLYPHS.get(char, char)


def normalise(text: str) -> tuple[str, Callable[[int, int], tuple[int, int]]]:
    """Return the deobfuscated text and a function that maps its spans back to the original."""
    rules, alignments = list(REWRITE_RULES), []
    non_ascii = (char for char in set(text) if not char.isascii())
    if confusables := "".join(
        sorted(c for c in non_ascii if normalise_character(c) != c)
    ):
        rules.insert(
            0,
            RewriteRule(
                f"[{confusables}]", lambda match: normalise_character(match[0])
            ),
        )
    for rule in rules:
        text, alignment = rule.apply(text)
        alignments.append(alignment)

    def to_source_span(start: int, end: int) -> tuple[int, int]:
        for alignment in reversed(alignments):
            start, end = alignment.source_span(start, end)
        return start, end

    return text, to_source_span


register_pickle_by_value(__name__)
