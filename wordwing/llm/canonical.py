"""Canonicalise texts into templates by replacing numbers, names and units with typed placeholders."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordwing.llm import tokens
from wordwing.llm.tokens import RaggedArray

# Token kinds. All except FIXED are replaced by a placeholder for their kind.
FIXED, NUMBER, NAME, UNIT, PRONOUN = range(5)

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Pronouns change along with names, so they are placeholders too.
PRONOUNS = "he she they him her them his hers their theirs".split()

# Units of length, mass, volume, time, currency and more. Each entry lists one unit's spellings.
UNITS = (
    "mm millimeter millimeters millimetre millimetres",
    "cm centimeter centimeters centimetre centimetres",
    "m meter meters metre metres",
    "km kilometer kilometers kilometre kilometres",
    "inch inches",
    "ft foot feet",
    "yd yard yards",
    "mile miles",
    "mg milligram milligrams",
    "g gram grams",
    "kg kilo kilos kilogram kilograms",
    "oz ounce ounces",
    "lb lbs pound pounds £",
    "ton tons tonne tonnes",
    "ml milliliter milliliters millilitre millilitres",
    "liter liters litre litres",
    "cup cups",
    "gallon gallons",
    "sec second seconds",
    "min minute minutes",
    "h hr hrs hour hours",
    "day days",
    "week weeks",
    "month months",
    "year years",
    "cent cents",
    "$ usd dollar dollars",
    "€ eur euro euros",
    "¥ yen yuan",
    "% percent",
    "° degree degrees",
    "mph",
    "kph",
)

_UNIT_BY_SPELLING = {
    spelling: unit.split()[0] for unit in UNITS for spelling in unit.split()
}

# Kana and Han characters are written without spaces, so each one is a separate token.
_CJK_RANGES = "\u3040-\u30ff\u3400-\u9fff"
_TOKEN_PATTERN = re.compile(
    rf"[^\W\d_{_CJK_RANGES}]+|\d+(?:[.,]\d+)*|[{_CJK_RANGES}$€£¥%°]"
)


@dataclass(frozen=True)
class Template(RaggedArray):
    """Token hashes (of the case-folded token or its canonical unit) and the tokens' ``kinds``."""

    kinds: np.ndarray

    def blanked(self, is_placeholder: np.ndarray) -> np.ndarray:
        """Return the token hashes, substituting the token kind where ``is_placeholder`` is true."""
        return np.where(is_placeholder, self.kinds.astype(np.uint64), self.values)

    def window_keys(self, width: int) -> list[np.ndarray]:
        """Return three hashes per window, in ``window_starts`` order.

        They cover the exact tokens, the template with names kept (which is case-insensitive), and
        the full template. A window of mostly placeholders would match any table of numbers, so it
        falls back to the previous hash.
        """
        starts = self.window_starts(width)
        is_placeholder = self.kinds != FIXED
        keys = [tokens.window_hashes(self.values, width)[starts]]
        for mask in (is_placeholder & (self.kinds != NAME), is_placeholder):
            cum_masked = tokens.lengths_to_offsets(mask)
            is_informative = (
                2 * (cum_masked[starts + width] - cum_masked[starts]) <= width + 2
            )
            template_hashes = tokens.window_hashes(self.blanked(mask), width)[starts]
            keys.append(np.where(is_informative, template_hashes, keys[-1]))
        return keys


def canonicalise(texts: pa.Array) -> Template:
    """Tokenise texts into letter runs, numbers and unit symbols, and classify each token.

    Classification ignores context: any capitalised word that matches no other kind is a name.
    """
    words = tokens.split_words(texts).refined(_TOKEN_PATTERN.findall)
    casefolded = pa.array(
        [word.casefold() for word in tokens.to_python_strings(words.vocabulary)],
        pa.string(),
    )
    unit = pa.array(_UNIT_BY_SPELLING.values()).take(
        pc.index_in(casefolded, pa.array(list(_UNIT_BY_SPELLING)))
    )
    hashes = tokens.string_hashes(pc.coalesce(unit, casefolded))
    first_char = pc.utf8_slice_codeunits(words.vocabulary, 0, 1)
    kind_masks = {
        NUMBER: pc.or_(
            pc.utf8_is_decimal(first_char), pc.is_in(casefolded, pa.array(NUMBER_WORDS))
        ),
        UNIT: unit.is_valid(),
        PRONOUN: pc.is_in(casefolded, pa.array(PRONOUNS)),
        NAME: pc.utf8_is_upper(first_char),
    }
    kinds = np.select(
        [np.asarray(mask, bool) for mask in kind_masks.values()],
        list(kind_masks),
        FIXED,
    )
    return Template(
        hashes[words.values], words.offsets, kinds.astype(np.int8)[words.values]
    )
