"""Build text templates by masking numbers, units and names with typed placeholders, and hash their sliding windows.

Terms are classified by spelling alone, so a passage yields the same template in any context. Every capitalised
word other than a function word is treated as a name, even at the start of a sentence.

Each text is tokenized at both word and phrase level. A *phrase* is a run of names, or a number together with
the number words and unit that follow it. At phrase level, "Ann Lee" maps to the same placeholder as "Tom",
"forty-five" as "30", and "$8" as "5 dollars".
"""

from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmart.llm import arrays
from playmart.llm.words import split_terms

# English words for numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
    billion dozen
""".split()

# Units of length, weight, volume, time, speed, money and proportion. Unit names also match with a plural "s".
UNIT_SYMBOLS = "mm cm km ft feet inches mg kg lb lbs oz ml sec min hr hrs mph kph usd eur gbp percent".split()
UNIT_NAMES = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch foot yard mile
    milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year cent dollar euro yen rupee degree
""".split()

# Words that are capitalised only because they start a sentence.
FUNCTION_WORDS = """
    a after an and are as at before but by can did do does each every find for from given he her his how i if in
    is it its let of on she so suppose that the their then there these they this to was we what when where which
    while who why with you
""".split()


class TermKind(IntEnum):
    """The type of a template term: a literal or one of the placeholder types."""

    LITERAL = 0
    NUMBER = 1
    UNIT = 2
    NAME = 3


# Each form masks all kinds up to and including the given one. The first detects verbatim copies even if they
# contain very few words, and the second detects copies with changed numbers even if capitalisation was lost.
_FORMS = (TermKind.LITERAL, TermKind.UNIT, TermKind.NAME)


@dataclass(frozen=True)
class Templates:
    """One tokenization of a batch of texts: the term ``kinds``, and hashes of the lowercased terms in ``values``."""

    values: np.ndarray
    kinds: np.ndarray
    offsets: np.ndarray

    def wholes(self) -> np.ndarray:
        """Return a hash of each text's full template."""
        return _list_hashes(np.where(self.kinds, self.kinds, self.values), self.offsets)

    def windows(
        self, width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each form's term kinds, window hashes, and a mask of windows that differ from the previous form.

        Windows that cross a text boundary are included; ``locate`` filters them out.
        """
        prev_hashes = None
        for form in _FORMS:
            kinds = self.kinds * (self.kinds <= form)
            hashes = arrays.window_hashes(np.where(kinds, kinds, self.values), width)
            yield kinds, hashes, (
                np.ones(len(hashes), bool)
                if prev_hashes is None
                else hashes != prev_hashes
            )
            prev_hashes = hashes

    def locate(self, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``starts`` of windows that lie within a single text, along with their text indices."""
        text_idx = np.searchsorted(self.offsets, starts, "right") - 1
        in_bounds = starts + width <= self.offsets[text_idx + 1]
        return starts[in_bounds], text_idx[in_bounds]


def build_templates(texts: pa.Array) -> tuple[Templates, Templates]:
    """Return the word-level and phrase-level templates of ``texts``. Their hash values are disjoint."""
    terms = split_terms(texts)
    lowered = pc.utf8_lower(terms.vocabulary)
    hashes = arrays.string_hashes(lowered).take(terms.ids)
    kinds = _classify_terms(terms.vocabulary, lowered).take(terms.ids)
    extends_number = (kinds == TermKind.UNIT) | _is_in(lowered, NUMBER_WORDS).to_numpy(
        zero_copy_only=False
    ).take(terms.ids)
    prev_kinds = np.roll(kinds, 1)
    extends_phrase = (prev_kinds == TermKind.NUMBER) & extends_number | (
        prev_kinds == TermKind.NAME
    ) & (kinds == TermKind.NAME)
    phrase_starts = np.flatnonzero(~(extends_phrase & terms.is_attached))
    phrase_hashes = _list_hashes(hashes, np.append(phrase_starts, len(hashes)))
    phrase_templates = Templates(
        phrase_hashes,
        kinds[phrase_starts],
        np.searchsorted(phrase_starts, terms.offsets),
    )
    return Templates(hashes, kinds, terms.offsets), phrase_templates


def _list_hashes(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    positional_hashes = arrays.mix(
        arrays.mix(values) + arrays.concat_ranges(1, np.diff(offsets)).view(np.uint64)
    )
    return np.diff(
        np.concatenate([np.zeros(1, np.uint64), np.cumsum(positional_hashes)])[offsets]
    )


def _is_in(lowered: pa.Array, words: list[str]) -> pa.Array:
    return pc.is_in(lowered, pa.array(words, lowered.type))


def _classify_terms(vocabulary: pa.Array, lowered: pa.Array) -> np.ndarray:
    first_chars = pc.utf8_slice_codeunits(vocabulary, 0, 1)
    masks = {
        TermKind.NUMBER: pc.or_(
            pc.utf8_is_numeric(first_chars), _is_in(lowered, NUMBER_WORDS)
        ),
        TermKind.UNIT: _is_in(
            lowered, [*UNIT_SYMBOLS, *UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES)]
        ),
        TermKind.NAME: pc.and_not(
            pc.utf8_is_upper(first_chars), _is_in(lowered, FUNCTION_WORDS)
        ),
    }
    return np.select(
        [mask.to_numpy(zero_copy_only=False) for mask in masks.values()], list(masks)
    ).astype(np.uint8)
