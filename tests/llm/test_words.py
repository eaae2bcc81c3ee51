import random

import numpy as np
import pyarrow as pa
import regex

from playmart.llm.arrays import slices, string_hashes
from playmart.llm.words import split_terms, split_words
from tests.llm.corpus import EDGE_CASE_TEXTS


def decode_words(words):
    vocabulary = words.vocabulary.to_pylist()
    return [
        [vocabulary[index] for index in ids]
        for ids in np.split(words.ids, words.offsets[1:-1])
    ]


def test_tokenization_matches_str_split_and_regex():
    rng = random.Random(1)
    alphabet = "ab12., \né\u00a0\u2003語🙂"
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(3000)
    ]
    term_pattern = r"[0-9]+(?:[.,][0-9]+)*|[\p{Han}\p{Hiragana}\p{Katakana}]|[a-zé]+"
    assert decode_words(split_words(pa.array(texts))) == [
        (text or "").split() for text in texts
    ]
    assert decode_words(split_terms(pa.array(texts)[1:])) == [
        regex.findall(term_pattern, text) for text in texts[1:]
    ]


def test_null_and_empty_texts_have_no_terms():
    assert decode_words(split_terms(pa.array([None, ""], pa.string()))) == [[], []]


def test_hash_depends_only_on_string_value():
    hashes = string_hashes(pa.array(["ab", "ba", "", "ab", "ab\x00"])).tolist()
    assert hashes[0] == hashes[3] and len(set(hashes)) == 4


def test_slices_cover_all_items_once():
    sizes = [0, 5, 0, 100, 3, 3, 0]
    assert [size for part in slices(sizes, 6) for size in sizes[part]] == sizes
    assert slices([], 6) == []
