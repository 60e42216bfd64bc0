"""Extract candidate licence statements from paragraphs, with word n-gram features for a classifier.

A paragraph produces a *claim* for a licence family at each mention of its name, and when it shares
a word trigram with the family's passages. The name is masked in a mention's n-grams, so what the
classifier learns about granting, denying or merely mentioning one licence generalises to all.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from difflib import SequenceMatcher
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordwing.llm import tokens
from wordwing.llm.licence_notices import SHORT_NAME_TEMPLATES, LicenceFamily

KINDS = NAMED, SHORT, QUOTED = "(named)", "(named in short)", "(quoted)"

_WORD_PATTERN = re.compile(r"[^\W_]+")
_SENTENCE_END_PATTERN = re.compile(r"(?<=\w\w[.;])\s")
# Context window size before and after a name, in words.
_BEFORE, _AFTER = 9, 4
# Placeholder tokens for licence names and numbers.
_NAME, _NUMBER = "_", "0"
# Tokens that may connect consecutive names in a list of licences.
_ENUMERATION_TOKENS = {
    _NAME,
    _NUMBER,
    "or",
    "and",
    "nor",
    "the",
    "version",
    "only",
    "later",
}


class Claim(NamedTuple):
    """A candidate licence ``family``, its feature ``grams``, and ``words`` to match to templates.

    The first element of ``grams`` is one of ``KINDS``.
    """

    family: str
    grams: list[str]
    words: list[str]
    templates: list[list[str]]

    def best_template(self) -> tuple[float, int, str]:
        """Return the fraction and count of words matched in order, and the best template's text."""

        def score_template(template: list[str]) -> tuple[float, int, str]:
            blocks = SequenceMatcher(
                None, self.words, template, False
            ).get_matching_blocks()
            n_matched = sum(
                block.size for block in blocks if block.size >= min(2, len(template))
            )
            return n_matched / len(template), n_matched, " ".join(template)

        return max(map(score_template, self.templates))


class ClaimExtractor:
    """Extracts claims from paragraphs for the licence families in a catalogue."""

    def __init__(self, catalogue: Mapping[str, LicenceFamily]):
        self._names = defaultdict(list)
        self._trigrams = defaultdict(set)
        self._passages = {}
        for family, entry in catalogue.items():
            for name in (*entry.names, *entry.short_names):
                words = _tokenize(name)
                self._names[words[0]].append(
                    (len(words), words, family, name in entry.short_names)
                )
            self._passages[family] = list(map(_tokenize, entry.passages))
            for trigram in set().union(*map(_trigrams, self._passages[family])):
                self._trigrams[trigram].add(family)
        self._around_short = [
            template.format(_NAME).split() for template in SHORT_NAME_TEMPLATES
        ]
        triggers = [
            words[:3]
            for name_entries in self._names.values()
            for _, words, _, _ in name_entries
        ]
        triggers += map(list, self._trigrams)
        self._signs = {
            width: tokens.ngram_hashes(
                _hash_phrases([t for t in triggers if len(t) == width]), width
            )
            for width in set(map(len, triggers))
        }

    def may_claim(self, paragraphs: pa.Array) -> np.ndarray:
        """Return the indices of paragraphs that may have claims, using a vectorised prefilter."""
        words = tokens.split_words(paragraphs).refined(_tokenize).hashed()
        starts = []
        for width, trigger_hashes in self._signs.items():
            is_trigger = pc.is_in(
                tokens.ngram_hashes(words, width), pa.array(trigger_hashes)
            )
            starts.append(words.window_starts(width)[np.asarray(is_trigger, bool)])
        return np.unique(
            np.searchsorted(words.offsets, np.concatenate(starts), "right") - 1
        )

    def claims(self, paragraph: str) -> Iterator[Claim]:
        """Yield all claims in a paragraph."""
        yield from self.namings(paragraph)
        yield from self.quotations(paragraph)

    def quotations(self, paragraph: str) -> Iterator[Claim]:
        """Yield a claim for each family whose passages share a trigram with the paragraph."""
        words = _tokenize(paragraph)
        grams_by_family = defaultdict(set)
        for trigram in self._trigrams.keys() & _trigrams(words):
            for family in self._trigrams[trigram]:
                grams_by_family[family].add(f"{family}: {' '.join(trigram)}")
        for family, grams in sorted(grams_by_family.items()):
            yield Claim(family, [QUOTED, *sorted(grams)], words, self._passages[family])

    def namings(self, paragraph: str) -> Iterator[Claim]:
        """Yield a claim for each licence name. Names in a list share that list's context words."""
        for sentence in _SENTENCE_END_PATTERN.split(paragraph):
            masked, mentions = self._without_names(sentence)
            for position, words, family, is_short in mentions:
                before = masked[max(position - _BEFORE, 0) : position]
                after = masked[position + 1 : position + 1 + _AFTER]
                grams = {" ".join([*before[-n:], _NAME]) for n in (1, 2, 3)}
                grams |= {" ".join([_NAME, *after[:n]]) for n in (1, 2)}
                grams |= {
                    f"{gram} .." for gram in (*before, *map(" ".join, pairwise(before)))
                }
                grams |= {f".. {word}" for word in after}
                if is_short:
                    context = [*before, _NAME, *after]
                    yield Claim(
                        family, [SHORT, *sorted(grams)], context, self._around_short
                    )
                else:
                    yield Claim(family, [NAMED, *sorted(grams)], words, [words])

    def _without_names(self, sentence: str) -> tuple[list[str], list[tuple]]:
        """Return the tokens with one placeholder per list of names, and each name with its position."""
        words, masked, mentions, i, in_list = _tokenize(sentence), ["^"], [], 0, False
        while i < len(words):
            candidates = self._names.get(words[i], ())
            if matches := [
                name for name in candidates if words[i : i + name[0]] == name[1]
            ]:
                length, *name = max(matches)
                del masked[mentions[-1][0] if in_list else len(masked) :]
                mentions.append((len(masked), *name))
                word, in_list = _NAME, True
            else:
                word = _NUMBER if words[i].isdecimal() else words[i]
                length = 1
            masked.append(word)
            i, in_list = i + length, in_list and word in _ENUMERATION_TOKENS
        return [*masked, "$"], mentions


def _tokenize(text: str) -> list[str]:
    normalised = text.lower().replace("licence", "license").replace("cannot", "can not")
    return _WORD_PATTERN.findall(
        normalised.replace("n't", " not").replace("n’t", " not")
    )


def _trigrams(words: list[str]) -> set[tuple[str, str, str]]:
    return set(zip(words, words[1:], words[2:]))


def _hash_phrases(phrases: list[list[str]]) -> tokens.RaggedArray:
    return tokens.Tokens.of(phrases).hashed()
