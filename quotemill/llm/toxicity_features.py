"""Dense text features for toxicity classification."""

from string import ascii_letters, ascii_uppercase, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quotemill.llm.arrays import (
    distinct,
    offsets_to_row_indices,
    pack_binary,
    reduce_rows,
    unpack_binary,
)
from quotemill.llm.words import (
    NON_ALPHANUMERIC,
    TokenizedTexts,
    isin_bytes,
    count_bytes,
    split_words,
)

# Common abusive English words, by category. Terms in other languages are learnt from the labels.
SEED_LEXICONS = {
    "insults": """clown clowns creep cretin disgusting dumb fool fools freak garbage idiot idiotic idiots imbecile jerk
        loser losers moron morons pathetic scum stupid trash ugly useless vermin worthless""",
    "profanity": "arse ass asshole bastard bitch bullshit crap damn dick fuck fucker fucking piss prick shit",
    "hostility": "despise destroy die hate kill murder punch shoot shut stab strangle",
}
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = """you your yours yourself u ur du dich dir dein deine euch tu toi ton tes vous votre tú tus usted
    ustedes vosotros"""
# Leetspeak characters and the letters they replace.
DISGUISES, DISGUISED = b"013457@$!", b"oieastasi"

PROXIMITY_WINDOW_WORDS = 4
STRONG_WEIGHT = 0.6
FEATURES = (
    *(
        f"{name}_{metric}"
        for name in (*SEED_LEXICONS, "strong", "learnt")
        for metric in ("count", "density")
    ),
    "learnt_peak",
    "second_person_density",
    "addressed_abuse",
    "address_closeness",
    "capitals",
    "exclamations",
    "punctuation",
    "obfuscation",
    "stretched_letters",
    "log_words",
)


class Lexicon(NamedTuple):
    """Learnt words and their weights in [0, 1], with one column per excluded fold and one for the full dataset."""

    words: pa.Array
    weights: np.ndarray


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row indices and word ids of all distinct (text, word) pairs, along with the vocabulary."""
    tokens, _ = _deobfuscate_words(texts)
    pairs = distinct(offsets_to_row_indices(tokens.bounds) << 32 | tokens.ids)
    return pairs >> 32, pairs & 0xFFFFFFFF, tokens.vocabulary


def feature_matrix(texts: pa.Array, lexicon: Lexicon, folds: np.ndarray) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text. ``folds`` selects the lexicon weight column for each text."""
    tokens, n_obfuscated = _deobfuscate_words(texts)
    row_indices = offsets_to_row_indices(tokens.bounds)
    n_words = np.maximum(tokens.counts, 1)
    data, offsets = unpack_binary(texts)
    n_bytes = np.maximum(np.diff(offsets), 1)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return reduce_rows(np.add, values, tokens.bounds)

    lexicon_ids = tokens.places_in(lexicon.words)
    weights = np.zeros(len(row_indices))
    weights[lexicon_ids >= 0] = lexicon.weights[
        lexicon_ids[lexicon_ids >= 0], folds[row_indices[lexicon_ids >= 0]]
    ]
    matches = [
        tokens.places_in(pa.array(seed_words.split())) >= 0
        for seed_words in SEED_LEXICONS.values()
    ]
    matches.append(weights >= STRONG_WEIGHT)
    is_pronoun = tokens.places_in(pa.array(SECOND_PERSON.split())) >= 0
    proximity = _second_person_proximity(
        np.any(matches, axis=0), is_pronoun, row_indices
    )
    is_elongated = (
        _between_letters_mask(data, offsets)
        & (data == np.roll(data, 1))
        & (data == np.roll(data, -1))
    )
    return np.column_stack(
        (
            *(
                value
                for total in map(sum_per_text, (*matches, weights))
                for value in (total, total / n_words)
            ),
            reduce_rows(np.maximum, weights, tokens.bounds),
            sum_per_text(is_pronoun) / n_words,
            sum_per_text(proximity >= 1 / PROXIMITY_WINDOW_WORDS),
            reduce_rows(np.maximum, proximity, tokens.bounds),
            count_bytes(texts, ascii_uppercase.encode()) / n_bytes,
            count_bytes(texts, b"!?") / n_words,
            count_bytes(texts, punctuation.encode()) / n_bytes,
            n_obfuscated / n_words,
            reduce_rows(np.add, is_elongated, offsets) / n_words,
            np.log(n_words),
        )
    )


def _deobfuscate_words(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Tokenize with leetspeak normalized ("id1ot" to "idiot"), and count substituted or masked letters per text."""
    data, offsets = unpack_binary(texts)
    is_obfuscated = isin_bytes(data, DISGUISES + b"*#") & _between_letters_mask(
        data, offsets
    )
    normalized = data.copy()
    normalized[is_obfuscated] = np.frombuffer(
        bytes.maketrans(DISGUISES, DISGUISED), np.uint8
    )[data[is_obfuscated]]
    return split_words(pack_binary(normalized, offsets), NON_ALPHANUMERIC), reduce_rows(
        np.add, is_obfuscated, offsets
    )


def _between_letters_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that lie between two ASCII letters in the same text."""
    is_letter = isin_bytes(data, ascii_letters.encode())
    mask = np.roll(is_letter, 1) & np.roll(is_letter, -1)
    mask[offsets[offsets < len(data)]] = mask[offsets[offsets > 0] - 1] = False
    return mask


def _second_person_proximity(
    is_abusive: np.ndarray, is_pronoun: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    """Return each abusive word's inverse distance to the nearest second-person pronoun in its text; otherwise 0."""
    proximity = np.zeros(len(row_indices))
    abusive_pos = np.flatnonzero(is_abusive)
    pronoun_pos = np.flatnonzero(is_pronoun)
    for side in (-1, 0) if len(pronoun_pos) else ():
        nearest = pronoun_pos.take(
            np.searchsorted(pronoun_pos, abusive_pos) + side, mode="clip"
        )
        inv_distance = (row_indices[nearest] == row_indices[abusive_pos]) / np.maximum(
            abs(nearest - abusive_pos), 1
        )
        proximity[abusive_pos] = np.maximum(proximity[abusive_pos], inv_distance)
    return proximity
