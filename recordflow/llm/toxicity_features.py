"""Dense toxicity features: lexicon matches, second-person targeting, all caps and obfuscation.

Each batch of texts is tokenised once. Properties are computed on the distinct tokens only, and
then aggregated per text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Second-person pronouns and possessives of English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    *("you", "your", "yours", "yourself", "yourselves", "you're", "u", "ur"),
    *("du", "dich", "dir", "dein", "deine", "ihr", "euch", "euer"),
    *("tu", "toi", "ton", "tes", "vous", "votre", "vos"),
    *("tú", "tus", "usted", "ustedes", "vosotros"),
)

# Lexicons contain whole words, plus stems to match unseen word forms.
TERM_KINDS = ("word", "stem")
STEM_LENGTH = 5

# Evidence is in nats; a term reaches this threshold by chance about once in a million times.
STRONG_EVIDENCE_THRESHOLD = 14.0

# Trees break ties by feature order, so features that are not diluted by text length come first.
FEATURES = (
    *(
        f"{kind}_{measure}"
        for kind in TERM_KINDS
        for measure in ("strong_hits", "top_evidence", "strong_density", "weak_density")
    ),
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "shouted_word_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "log_words",
)

# Punctuation to trim from tokens, and character substitutions used to evade filters.
_PUNCTUATION = "!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~«»‘’‚“”„…¡¿–—"
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", ".-_*")
_OBFUSCATION_PATTERN = "|".join(
    [r"\pL[013457@$!*]+\pL", r"^[013457@$]\pL{3}", r"^(\pL[._*-]){2,}\pL$"]
    + [letter * 3 for letter in ascii_lowercase]
)


@dataclass(frozen=True)
class Lexicon:
    """Term scores: ``evidence[i, view]`` is the evidence that ``terms[i]`` is toxic, or 0 if none.

    Each view is fitted on different rows, so training texts can be scored without label leakage.
    """

    terms: pa.Array
    evidence: np.ndarray


class TokenisedBatch:
    """Dictionary-encoded tokens: token ``i`` is ``spellings[codes[i]]`` in text ``owners[i]``."""

    def __init__(self, texts: pa.Array):
        tokens = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
        encoded = tokens.flatten().dictionary_encode()
        self.texts = len(texts)
        self.spellings = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        # Even an empty text yields one token, so these offsets are strictly increasing.
        self._starts = tokens.offsets.to_numpy()[:-1]
        self.owners = np.repeat(
            np.arange(len(texts)), tokens.value_lengths().to_numpy()
        )

        normalised = pc.utf8_trim(pc.utf8_lower(self.spellings), _PUNCTUATION)
        self.disguised = pc.match_substring_regex(normalised, _OBFUSCATION_PATTERN)
        deobfuscated = [
            _deobfuscate(word) for word in normalised.filter(self.disguised).to_pylist()
        ]
        words = pc.replace_with_mask(
            normalised, self.disguised, pa.array(deobfuscated, normalised.type)
        )
        self.terms = {
            "word": words,
            "stem": pc.utf8_slice_codeunits(words, 0, STEM_LENGTH),
        }

    def per_word(self, spelling_values: pa.Array) -> np.ndarray:
        return spelling_values.to_numpy(zero_copy_only=False)[self.codes]

    def total(self, spelling_values: pa.Array) -> np.ndarray:
        """Sum a per-spelling value over the tokens of each text."""
        return np.add.reduceat(
            self.per_word(spelling_values), self._starts, dtype=np.int64
        )


def _deobfuscate(word: str) -> str:
    return re.sub(r"(.)\1{2,}", r"\1", word.translate(_LEETSPEAK_TABLE))


def count_terms(texts: pa.Array, group_ids: np.ndarray, group_count: int) -> pa.Table:
    """Return each ``kind`` and ``term`` with its document frequency per group as ``texts``."""
    batch, tables = TokenisedBatch(texts), []
    for kind, terms in batch.terms.items():
        encoded = terms.dictionary_encode()
        n_terms = len(encoded.dictionary)
        pairs = np.sort(batch.owners * n_terms + batch.per_word(encoded.indices))
        text_ids, codes = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], n_terms)
        counts = np.bincount(
            codes * group_count + group_ids[text_ids], minlength=n_terms * group_count
        )
        offsets = np.arange(n_terms + 1, dtype=np.int32) * group_count
        by_group = pa.ListArray.from_arrays(offsets, counts)
        terms = encoded.dictionary.cast(pa.string())
        tables.append(
            pa.table(
                {"kind": pa.repeat(kind, n_terms), "term": terms, "texts": by_group}
            )
        )
    return pa.concat_tables(tables)


def extract_features(
    texts: pa.Array, view_ids: np.ndarray, lexicons: dict[str, Lexicon]
) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, using the lexicon view selected by ``view_ids``."""
    batch = TokenisedBatch(texts)
    spellings = batch.spellings
    lengths = pc.utf8_length(spellings)
    n_words = np.maximum(batch.total(pc.greater(lengths, 0)), 1)
    n_characters = np.maximum(batch.total(lengths), 1)

    features, toxic_positions = {}, []
    for kind, lexicon in lexicons.items():
        term_ids = batch.per_word(
            pc.index_in(batch.terms[kind], lexicon.terms).fill_null(-1)
        )
        match_positions = np.flatnonzero(term_ids >= 0)
        text_ids = batch.owners[match_positions]
        evidence = lexicon.evidence[term_ids[match_positions], view_ids[text_ids]]
        is_strong = evidence >= STRONG_EVIDENCE_THRESHOLD
        strong_hits = np.bincount(text_ids[is_strong], minlength=batch.texts)
        weak_hits = np.bincount(
            text_ids[(evidence > 0) & ~is_strong], minlength=batch.texts
        )
        features[f"{kind}_strong_density"] = strong_hits / n_words
        features[f"{kind}_weak_density"] = weak_hits / n_words
        features[f"{kind}_strong_hits"] = strong_hits
        features[f"{kind}_top_evidence"] = _max_per_text(
            evidence, text_ids, batch.texts
        )
        toxic_positions.append(match_positions[is_strong])

    def char_rate(pattern: str) -> np.ndarray:
        return batch.total(pc.count_substring_regex(spellings, pattern)) / n_characters

    is_second_person = pc.is_in(batch.terms["word"], pa.array(SECOND_PERSON_PRONOUNS))
    is_all_caps = pc.and_(pc.utf8_is_upper(spellings), pc.greater(lengths, 2))
    features |= {
        "second_person_density": batch.total(is_second_person) / n_words,
        "second_person_proximity": _second_person_proximity(
            batch, np.concatenate(toxic_positions), is_second_person
        ),
        "capital_rate": char_rate(r"\p{Lu}"),
        "shouted_word_rate": batch.total(is_all_caps) / n_words,
        "punctuation_rate": char_rate(r"\pP"),
        "exclamation_rate": char_rate("[!?]"),
        "obfuscation_rate": batch.total(batch.disguised) / n_words,
        "log_words": np.log(n_words),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _second_person_proximity(
    batch: TokenisedBatch, toxic_positions: np.ndarray, is_second_person: pa.Array
) -> np.ndarray:
    """Return each text's inverse minimum token distance between toxic and second-person terms."""
    pronoun_positions = np.flatnonzero(batch.per_word(is_second_person))
    if not len(pronoun_positions):
        return np.zeros(batch.texts)
    next_idx = np.searchsorted(pronoun_positions, toxic_positions)
    nearest = pronoun_positions[
        np.clip([next_idx - 1, next_idx], 0, len(pronoun_positions) - 1)
    ]
    same_text = batch.owners[nearest] == batch.owners[toxic_positions]
    proximity = (same_text / np.maximum(np.abs(nearest - toxic_positions), 1)).max(
        axis=0
    )
    return _max_per_text(proximity, batch.owners[toxic_positions], batch.texts)


def _max_per_text(values: np.ndarray, text_ids: np.ndarray, texts: int) -> np.ndarray:
    maxima = np.zeros(texts)
    np.maximum.at(maxima, text_ids, values)
    return maxima
