"""Dense toxicity features: lexicon densities, second-person address, emphasis and obfuscation."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimcast.llm.classifiers import safe_divide
from claimcast.llm.ragged import Ragged
from claimcast.llm.words import (
    LETTERS,
    Words,
    in_byte_class,
    byte_class,
    splitmix64,
    translate,
)

# Common insults in English, German, French and Spanish.
INSULTS = tuple("""
    asshole bastard bitch clown coward creep cretin disgusting dumb dumbass filth fool freak garbage
    idiot idiots imbecile jerk loser losers moron morons pathetic scum scumbag stupid trash ugly
    useless vermin worthless
    abschaum arschloch depp dummkopf mistkerl trottel versager vollidiot
    abruti connard connasse crétin débile imbécile ordure salaud
    asqueroso basura cabrón escoria estúpido gilipollas idiota imbécil
    """.split())
# Second-person pronouns in the same languages.
SECOND_PERSON_PRONOUNS = tuple("""
    u ur you your yours yourself yourselves
    dein deine dich dir du euch
    toi ton tu votre vous
    eres tú usted ustedes vosotros
    """.split())
# Look-alike (leetspeak) characters and the letters they replace.
LOOK_ALIKES = b"013457@$"
LOOK_ALIKE_LETTERS = b"oieastas"

# Words are also looked up by prefixes of these byte lengths, to match inflections and compounds.
_STEM_LENGTHS = (4, 5, 6, 7)
_PROXIMITY_WINDOW = 5
_FILTER_BITS = 20
_LOOK_ALIKE_TRANSLATION = bytes.maketrans(LOOK_ALIKES, LOOK_ALIKE_LETTERS)
_IS_LOOK_ALIKE = byte_class(LOOK_ALIKES)
_UPPERCASE = byte_class(string.ascii_uppercase.encode())
_EMPHASIS_MARKS = byte_class(b"!?")
_PUNCTUATION = byte_class(string.punctuation.encode())


@dataclass(frozen=True)
class Lexicon:
    """Hashed ``terms`` in ascending order, each with a row of alternative ``weights``."""

    terms: np.ndarray
    weights: np.ndarray
    _filter: np.ndarray

    @classmethod
    def of_terms(cls, terms: np.ndarray, weights: np.ndarray) -> "Lexicon":
        """Build a lexicon from distinct hashes produced by ``hash_word_terms``."""
        order = np.argsort(terms)
        prefilter = np.zeros(2**_FILTER_BITS, bool)
        prefilter[_leading_bits(terms)] = True
        return cls(terms[order], weights[order], prefilter)

    @classmethod
    def of_words(cls, words: Sequence[str]) -> "Lexicon":
        """Build a lexicon of whole words, each with weight 1."""
        terms = np.unique(
            normalise_words(pa.array([" ".join(words)]))[0].hashes().values
        )
        return cls.of_terms(terms, np.ones((len(terms), 1)))

    def find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``terms`` and return each match's index in the input and in the lexicon."""
        candidates = np.flatnonzero(self._filter[_leading_bits(terms)])
        entries = np.searchsorted(self.terms, terms[candidates]).clip(
            max=len(self.terms) - 1
        )
        is_match = self.terms[entries] == terms[candidates]
        return candidates[is_match], entries[is_match]


def normalise_words(strings: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the lowercased words with look-alikes replaced, and the replacement count per text.

    One or two look-alikes are replaced only if a letter follows, which preserves numbers and prices.
    """
    texts = Ragged.from_strings(pc.utf8_lower(strings))
    is_look_alike = in_byte_class(texts.values, _IS_LOOK_ALIKE)
    is_obfuscated = is_look_alike & texts.holding(
        in_byte_class(texts.values, LETTERS)
    ).shifted(-1)
    is_obfuscated |= is_look_alike & texts.holding(is_obfuscated).shifted(-1)
    normalised = texts.values.copy()
    normalised[is_obfuscated] = translate(
        normalised[is_obfuscated], _LOOK_ALIKE_TRANSLATION
    )
    return Words.split(texts.holding(normalised), LETTERS), texts.count(is_obfuscated)


def hash_word_terms(words: Words) -> list[np.ndarray]:
    """Hash each word and each of its stems. A word shorter than the stem uses its own hash."""
    word_hashes = words.hashes().values
    prefixes = words.beginnings(max(_STEM_LENGTHS))
    stem_hashes = (
        np.where(
            words.sizes >= length,
            splitmix64(prefixes & np.uint64(256**length - 1)),
            word_hashes,
        )
        for length in _STEM_LENGTHS
    )
    return [word_hashes, *stem_hashes]


def compute_dense_features(
    strings: pa.Array,
    learned_lexicon: Lexicon,
    weight_indices: np.ndarray,
    insults: Lexicon,
    pronouns: Lexicon,
) -> np.ndarray:
    """Return one feature row per text. ``weight_indices`` selects its column of learned weights."""
    words, n_obfuscated = normalise_words(strings)
    word_starts = words.starts
    text_ids = words.starts.owners()
    terms = hash_word_terms(words)
    insult_weights, word_weights, stem_weights = np.zeros((3, len(text_ids)))
    insult_weights[insults.find(terms[0])[0]] = 1
    for hashes, weights in zip(
        terms, [word_weights] + [stem_weights] * len(_STEM_LENGTHS)
    ):
        positions, entries = learned_lexicon.find(hashes)
        matched_weights = learned_lexicon.weights[
            entries, weight_indices[text_ids[positions]]
        ]
        weights[positions] = np.maximum(weights[positions], matched_weights)
    max_weights = np.maximum(insult_weights, np.maximum(word_weights, stem_weights))

    features = [np.log1p(word_starts.lengths)]
    for weights in (max_weights, insult_weights, word_weights, stem_weights):
        hits = word_starts.holding(weights).where(weights > 0)
        sum_squares = hits.holding(hits.values**2).reduce(np.add)
        features += [
            hits.reduce(np.maximum),
            sum_squares,
            safe_divide(sum_squares, word_starts.lengths),
        ]
    features += _compute_second_person_features(
        word_starts.holding(max_weights), text_ids, pronouns.find(terms[0])[0]
    )
    features += [
        safe_divide(n_obfuscated, word_starts.lengths),
        *_compute_style_features(strings, words),
    ]
    return np.column_stack(features)


def _compute_second_person_features(
    weights: Ragged, text_ids: np.ndarray, pronoun_positions: np.ndarray
) -> list:
    """Return the pronoun rate and the max and sum of nearby term weights, divided by distance."""
    proximity = np.zeros(len(text_ids))
    for distance in range(_PROXIMITY_WINDOW, 0, -1):
        for neighbours in (pronoun_positions - distance, pronoun_positions + distance):
            start = weights.offsets[text_ids[pronoun_positions]]
            end = weights.offsets[text_ids[pronoun_positions] + 1]
            proximity[neighbours[(neighbours >= start) & (neighbours < end)]] = (
                1 / distance
            )
    scaled_weights = weights.holding(weights.values * proximity)
    n_pronouns = np.bincount(text_ids[pronoun_positions], minlength=len(weights))
    return [
        safe_divide(n_pronouns, weights.lengths),
        scaled_weights.reduce(np.maximum),
        scaled_weights.reduce(np.add),
    ]


def _compute_style_features(strings: pa.Array, words: Words) -> list:
    """Return rates of uppercase, punctuation, and asterisk-masked, elongated or spaced-out words."""
    texts = Ragged.from_strings(strings)
    data = texts.values
    letters, uppercase, emphasis = (
        texts.holding(in_byte_class(data, char_class))
        for char_class in (LETTERS, _UPPERCASE, _EMPHASIS_MARKS)
    )
    masks = (
        uppercase.values,
        uppercase.values & uppercase.shifted(1) & uppercase.shifted(2),
        emphasis.values,
        emphasis.values & emphasis.shifted(1),
        in_byte_class(data, _PUNCTUATION),
        (data == ord("*")) & letters.shifted(1),
        letters.values & (data == texts.shifted(1)) & (data == texts.shifted(2)),
    )
    single_letter = words.starts.holding(words.sizes == 1)
    n_spaced_out = single_letter.count(
        single_letter.values & single_letter.shifted(1) & single_letter.shifted(2)
    )
    rates = [safe_divide(texts.count(mask), texts.lengths) for mask in masks]
    return [*rates, safe_divide(n_spaced_out, single_letter.lengths)]


def _leading_bits(terms: np.ndarray) -> np.ndarray:
    return (terms >> np.uint64(64 - _FILTER_BITS)).view(np.int64)
