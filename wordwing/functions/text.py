"""Tokenize text into words (for counting) and terms (for indexing)."""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordwing.functions.evaluation import let

# Word delimiters: space, tab, line feed, carriage return, form feed.
SEPARATORS = r" \t\n\r\f"
# Unicode line breaks. They do not split a word, but exclude it from the counts by initial.
UNICODE_LINE_BREAKS = r"\u0085\u2028\u2029"
# The initials counted by default, in bucket order.
INITIALS = "mnopq"

# Words too common to index.
STOP_WORDS = ("this", "the", "that", "are", "was", "will", "and", "not", "all")
# A sequence of Unicode word characters.
TOKEN_PATTERN = r"(?U)\w+"
# Tokens joined by single hyphens or apostrophes, as in "all-in" or "don't".
COMPOUND_TOKEN_PATTERN = r"(?U)\w+(?:['-]\w+)*+"
# Letters and combining marks only; digits and underscores end the token.
LETTERS_PATTERN = r"[\p{L}\p{M}]+"


def words(text: Column | str) -> Column:
    """Split text into words, preserving order, case and punctuation."""
    return F.regexp_extract_all(text, F.lit(f"[^{SEPARATORS}]+"), 0)


def words_with_initial(text: Column | str, initials: str = INITIALS) -> Column:
    """Extract the words that start with one of ``initials``, ignoring case."""
    if not (initials.isascii() and initials.isalpha()):
        raise ValueError(f"initials must be ASCII letters, got {initials!r}")
    first_char = f"[{initials.lower()}{initials.upper()}]"
    suffix = f"[^{SEPARATORS}{UNICODE_LINE_BREAKS}]*+"
    word_char = f"[^{SEPARATORS}]"
    return F.regexp_extract_all(
        text, F.lit(f"{first_char}(?<!{word_char}.){suffix}(?!{word_char})"), 0
    )


def initial_bucket(word: Column | str, initials: str = INITIALS) -> Column:
    """Return the zero-based index of a word's first letter in ``initials``."""
    upper_then_lower = F.lit(initials.upper() + initials.lower())
    return (F.position(F.substring(word, 1, 1), upper_then_lower) - 1) % len(initials)


@dataclass(frozen=True)
class Analyzer:
    """Tokenizes text into index terms. ``pattern`` is a Java regular expression for one token."""

    pattern: str = TOKEN_PATTERN
    stop_words: tuple[str, ...] = STOP_WORDS
    min_length: int = 3

    @classmethod
    def from_json(cls, text: str) -> "Analyzer":
        """Deserialize an analyzer from the output of ``to_json``."""
        settings = json.loads(text)
        return cls(
            settings["pattern"], tuple(settings["stop_words"]), settings["min_length"]
        )

    def to_json(self) -> str:
        """Serialize the settings to store with an index, so queries are tokenized the same way."""
        return json.dumps(asdict(self))

    def terms(self, text: Column | str) -> Column:
        """Extract terms in order, keeping duplicates. Null text yields an empty array.

        A term is a lowercased token that starts with a letter, has at least ``min_length``
        characters, contains no underscore or ASCII digit and is not a stop word.
        """
        tokens = F.regexp_extract_all(
            F.coalesce(text, F.lit("")), F.lit(self.pattern), 0
        )
        return F.filter(
            F.transform(tokens, lambda token: F.lower(token)),
            lambda term: (F.length(term) >= self.min_length)
            & ~term.isin(*self.stop_words)
            & term.rlike(r"\A\p{L}[^_0-9]*\z"),
        )


STANDARD_ANALYZER = Analyzer()


def count_items(items: Column, item_name: str, count_name: str) -> Column:
    """Count each distinct item in an array, returning a sorted array of (item, count) structs.

    Counting within the row avoids a shuffle: equal items are adjacent once the array is sorted,
    so each count is the difference between the end indices of consecutive runs.
    """

    def run_length_encode(sorted_items: Column) -> Column:
        end_markers = F.transform(
            sorted_items,
            lambda item, i: F.when(~item.eqNullSafe(F.get(sorted_items, i + 1)), i),
        )
        return let(
            F.filter(end_markers, lambda marker: marker.isNotNull()),
            lambda run_ends: F.transform(
                run_ends,
                lambda end, i: F.struct(
                    F.get(sorted_items, end).alias(item_name),
                    (end - F.coalesce(F.get(run_ends, i - 1), F.lit(-1)))
                    .cast("bigint")
                    .alias(count_name),
                ),
            ),
        )

    return let(F.sort_array(items), run_length_encode)
