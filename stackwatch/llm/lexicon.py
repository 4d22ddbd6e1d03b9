"""Weighted term lexicon with Aho-Corasick matching over normalized, deobfuscated text."""

import math
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import ahocorasick

# Maps lowercase Cyrillic, Greek and phonetic letters to the Latin letters that they or their uppercase forms resemble.
_HOMOGLYPHS = dict(
    zip(
        "авекмнорстухѕіјԁԛԝһӏαβεζηικμνορτυχıɑɡ", "abekmhopctyxsijdqwhlabezhikmvoptuxiag"
    )
)
# Leetspeak digits and symbols, mapped to the letters they replace.
_LEETSPEAK_TABLE = str.maketrans("0134578$@!", "oieastbsai")
_LEETSPEAK_PATTERN = re.compile("[0-9$@!]+")
_SHORT_TEXT_WORDS, _LENGTH_EXPONENT = 100, 0.75


class _CharFoldingTable(dict):
    """Translation table that lazily computes and caches the folded form of each code point."""

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        if unicodedata.category(character) in ("Cf", "Mn", "Me"):
            self[code_point] = ""
        elif (
            character.isalnum()
            or character in "$@!"
            or unicodedata.category(character) == "Mc"
        ):
            self[code_point] = "".join(
                _HOMOGLYPHS.get(letter, letter) for letter in character.lower()[:1]
            )
        else:
            self[code_point] = " "
        return self[code_point]


_CHAR_FOLDING_TABLE = _CharFoldingTable()


def fold(text: str) -> str:
    """Normalize text to lowercase, single-spaced words and undo common obfuscations.

    Maps styled letters and homoglyphs to plain Latin, strips invisible characters and uncomposed combining marks,
    and decodes digits or symbols next to a letter as leetspeak. Standalone numbers and accented letters are preserved.
    """
    normalized = unicodedata.normalize("NFKC", text).translate(_CHAR_FOLDING_TABLE)
    return " ".join(_LEETSPEAK_PATTERN.sub(_decode_leetspeak, normalized).split())


def _decode_leetspeak(match: re.Match) -> str:
    symbols, text = match[0], match.string
    follows_letter = text[match.start() - 1 : match.start()].isalpha()
    precedes_letter = text[match.end() : match.end() + 1].isalpha()
    if not (follows_letter and precedes_letter):
        symbols = symbols.replace("@", " ").replace("!", " ")
    return (
        symbols.translate(_LEETSPEAK_TABLE)
        if follows_letter or precedes_letter
        else symbols
    )


def length_norm(n_words: float) -> float:
    """Return the length normalization divisor for a text's summed weights. It grows sublinearly with word count."""
    return (1 + n_words / _SHORT_TEXT_WORDS) ** _LENGTH_EXPONENT


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms matched as whole words or phrases. A trailing ``*`` makes the last word a prefix match.

    Matches contained in one of the ``exceptions``, which use the same syntax, are ignored.
    ``background`` is the baseline evidence for a text with no matches.
    """

    weights: Mapping[str, float]
    exceptions: Collection[str] = ()
    background: float = 0.01

    def score(self, folded_text: str, terms: Collection[str]) -> float:
        """Return the probability, from 0 to 1, that at least one of the matched ``terms`` is a true positive."""
        evidence = sum(self.weights[term] for term in terms) / length_norm(
            folded_text.count(" ") + 1
        )
        return -math.expm1(-max(0.0, self.background + evidence))

    def matches(self, folded_text: str) -> list[tuple[int, int, str]]:
        """Return ``(start, end, term)`` for each match in the folded text."""
        if not self.weights:
            return []
        term_matches, exception_matches = [], []
        for end_index, entries in self._automaton.iter(
            f" {folded_text} ".replace("l", "i")
        ):
            for end_offset, length, i_positions, term in entries:
                start = end_index - end_offset
                if not i_positions or all(
                    folded_text[start + pos] == "i" for pos in i_positions
                ):
                    (term_matches if term else exception_matches).append(
                        (start, start + length, term)
                    )
        exception_matches.sort()
        exception_starts = [start for start, _, _ in exception_matches]
        max_exception_ends = [
            -1,
            *accumulate((end for _, end, _ in exception_matches), max),
        ]
        return [
            match
            for match in term_matches
            if max_exception_ends[bisect_right(exception_starts, match[0])] < match[1]
        ]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Build the Aho-Corasick automaton for all terms and exceptions.

        "1" folds to "i" but can also mean "l", so "l" is matched as "i" and each literal "i" is verified afterwards.
        """
        automaton = ahocorasick.Automaton()
        for phrase, term in [
            *zip(self.weights, self.weights),
            *((phrase, "") for phrase in self.exceptions),
        ]:
            folded_phrase = fold(phrase)
            pattern = (
                f" {folded_phrase}" if phrase.endswith("*") else f" {folded_phrase} "
            ).replace("l", "i")
            i_positions = tuple(
                pos for pos, letter in enumerate(folded_phrase) if letter == "i"
            )
            automaton.add_word(
                pattern,
                (
                    *automaton.get(pattern, ()),
                    (len(pattern) - 1, len(folded_phrase), i_positions, term),
                ),
            )
        automaton.make_automaton()
        return automaton
