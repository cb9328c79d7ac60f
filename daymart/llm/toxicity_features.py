"""Dense features for toxicity classification, and the lexicon used to compute some of them."""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_letters, ascii_uppercase, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daymart.llm import arrays
from daymart.llm.words import WHITESPACE, Words, ascii_mask, to_utf8_buffer

# Common English insults. Additional terms, in any language, are learned from labeled data.
INSULTS = (
    "asshole bastard bitch cretin disgusting dumb fool idiot idiots imbecile jerk loser losers "
    "moron morons pathetic scum stupid trash ugly worthless"
)
# Second-person words in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself u ur du dich dir dein deine ihr euch "
    "tu toi ton tes vous votre tú usted ustedes vosotros tus"
)
# Leetspeak characters and the letters they represent.
_LOOKALIKES, _LETTERS = "013457@$", "oieastas"

_LOOKALIKE_TABLE = bytes.maketrans(_LOOKALIKES.encode(), _LETTERS.encode())
_SEPARATORS = WHITESPACE + "".join(
    char for char in punctuation if char not in _LOOKALIKES
)

# A term is a whole word or a fixed-length byte prefix, which also matches inflected forms.
TERM_SIZES = {"word": None, "long_stem": 7, "short_stem": 5}
WEAK, STRONG = 0.4, 0.7
_NEAR_WORDS = 4

FEATURES = (
    "insult_density",
    *(
        f"{term_type}_{metric}"
        for term_type in TERM_SIZES
        for metric in ("weak_density", "strong_density", "top_weight")
    ),
    "lexicon_density",
    "second_person_density",
    "second_person_closeness",
    "aimed_density",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "stretching_rate",
    "log_words",
)


@dataclass(frozen=True)
class Lexicon:
    """Hashed terms with their document frequencies in the toxic and clean training classes."""

    terms: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    toxic_share: float

    def hits(
        self, terms: np.ndarray, labels: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and weights of terms found in the lexicon.

        During training, ``labels`` gives the document's label at each position. It is subtracted
        from the counts (leave-one-out) so that training weights resemble those of unseen texts.
        """
        matches = pc.index_in(
            pa.array(terms.view(np.int64)), pa.array(self.terms, pa.int64())
        )
        positions = np.flatnonzero(matches.is_valid().to_numpy(zero_copy_only=False))
        term_indices = matches.drop_null().to_numpy()
        toxic = self.toxic[term_indices]
        clean = self.clean[term_indices]
        if labels is not None:
            toxic = toxic - labels[positions]
            clean = clean - (1 - labels[positions])
        return positions, term_weight(toxic, clean, self.toxic_share)


def term_weight(toxic, clean, toxic_prior: float):
    """Compute weights from count arrays or Columns: 0 at the corpus prior, towards 1 above it."""
    return (toxic - toxic_prior * (toxic + clean)) / (
        (toxic + clean + 2) * (1 - toxic_prior)
    )


def normalise_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words, dropping punctuation and mapping leetspeak to letters."""
    return Words.split(pc.utf8_lower(texts), _SEPARATORS).translate(_LOOKALIKE_TABLE)


def hash_terms(words: Words) -> dict[str, np.ndarray]:
    """Return per-word hashes for each term type in ``TERM_SIZES``."""
    return {
        term_type: (words.stems(size) if size else words).hashes(seed)
        for seed, (term_type, size) in enumerate(TERM_SIZES.items())
    }


def features(
    texts: pa.Array, lexicon: Lexicon, labels: np.ndarray | None = None
) -> np.ndarray:
    """Compute one row of ``FEATURES`` per full text. Pass ``labels`` for training texts."""
    words = normalise_words(texts)
    terms = hash_terms(words)
    row_indices = arrays.row_indices(words.offsets)
    n_words = np.maximum(np.diff(words.offsets), 1)
    word_labels = None if labels is None else labels[row_indices]

    def density(positions: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(row_indices[positions], weights, len(texts)) / n_words

    def max_per_text(positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        result = np.zeros(len(texts))
        np.maximum.at(result, row_indices[positions], values)
        return result

    insult_positions = _find_term_positions(terms["word"], INSULTS)
    columns = {
        "insult_density": density(insult_positions),
        "log_words": np.log(n_words),
    }
    word_scores = np.zeros(len(row_indices))
    word_scores[insult_positions] = 1
    for term_type, hashes in terms.items():
        positions, weights = lexicon.hits(hashes, word_labels)
        columns[f"{term_type}_weak_density"] = density(positions[weights >= WEAK])
        columns[f"{term_type}_strong_density"] = density(positions[weights >= STRONG])
        columns[f"{term_type}_top_weight"] = max_per_text(positions, weights)
        word_scores[positions] = np.maximum(word_scores[positions], weights)

    toxic_positions = np.flatnonzero(word_scores >= WEAK)
    pronoun_positions = _find_term_positions(terms["word"], SECOND_PERSON)
    distances = _nearest_match_distances(
        toxic_positions, pronoun_positions, row_indices
    )
    columns["lexicon_density"] = density(
        toxic_positions, word_scores[toxic_positions] ** 4
    )
    columns["second_person_density"] = density(pronoun_positions)
    columns["second_person_closeness"] = max_per_text(
        toxic_positions, word_scores[toxic_positions] / np.maximum(distances, 1)
    )
    columns["aimed_density"] = density(toxic_positions[distances <= _NEAR_WORDS])
    columns |= _character_rates(texts, n_words)
    return np.column_stack([columns[name] for name in FEATURES])


def _find_term_positions(hashes: np.ndarray, terms: str) -> np.ndarray:
    term_hashes = pa.array(Words.split(pa.array([terms])).hashes())
    return np.flatnonzero(
        pc.is_in(pa.array(hashes), term_hashes).to_numpy(zero_copy_only=False)
    )


def _nearest_match_distances(
    positions: np.ndarray, matches: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    """Return the distance in words from each position to the nearest match in the same text."""
    distances = np.full(len(positions), np.inf)
    next_indices = np.searchsorted(matches, positions)
    for neighbor_indices in (next_indices - 1, next_indices) if len(matches) else ():
        neighbors = matches.take(neighbor_indices, mode="clip")
        same_text = row_indices[neighbors] == row_indices[positions]
        distances = np.minimum(
            distances, np.where(same_text, np.abs(neighbors - positions), np.inf)
        )
    return distances


def _character_rates(texts: pa.Array, n_words: np.ndarray) -> dict[str, np.ndarray]:
    data, offsets = to_utf8_buffer(texts, " ")

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    codes = np.frombuffer(data, np.uint8)
    is_letter = ascii_mask(data, ascii_letters)
    is_substitute = ascii_mask(data, _LOOKALIKES + "*#!")
    is_obfuscated = is_letter[:-2] & is_substitute[1:-1] & is_letter[2:]
    is_tripled = (
        is_letter[:-2] & (codes[:-2] == codes[1:-1]) & (codes[:-2] == codes[2:])
    )
    n_bytes = np.diff(offsets)
    return {
        "capital_rate": count_per_text(ascii_mask(data, ascii_uppercase)) / n_bytes,
        "punctuation_rate": count_per_text(ascii_mask(data, punctuation)) / n_bytes,
        "exclamation_rate": count_per_text(codes == ord("!")) / n_words,
        "obfuscation_rate": count_per_text(is_obfuscated) / n_words,
        "stretching_rate": count_per_text(is_tripled) / n_words,
    }
