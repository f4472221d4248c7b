"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A trigram is the product of its letters'
vectors, each rotated by its position, so that order matters.  The sum over the trigrams of
a text is its profile; the sum over all texts of a language is the language's prototype.  A
text is in the language whose prototype has the highest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starworks.llm.letters import BITS, DIGIT, SPACE, letter_codes, ngrams, without_repeats

DIMENSIONS = 1024
UNKNOWN = "und"

_LETTERS = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (1 << BITS, DIMENSIONS))
_ROTATED = [np.roll(_LETTERS, k, axis=1) for k in (2, 1, 0)]


def _trigrams(text: str | None) -> np.ndarray:
    codes = letter_codes(text or "")
    codes = np.where(codes >= DIGIT, SPACE, codes)
    return ngrams(without_repeats(codes, SPACE), 3) if codes.any() else np.zeros(0, np.int32)


def _profile(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Bundle of the vectors of ``grams``, each as often as it occurs."""
    total = np.zeros(DIMENSIONS)
    for k in range(0, len(grams), 4096):
        part = grams[k : k + 4096]
        first, second, third = (v[(part >> s) & 63] for v, s in zip(_ROTATED, (2 * BITS, BITS, 0)))
        total += counts[k : k + 4096].astype(np.float32) @ (first * second * third).astype(np.float32)
    return total


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    prototypes: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of ``text`` and its cosine; ``und`` and 0 without letters."""
        grams, counts = np.unique(_trigrams(text), return_counts=True)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        profile = _profile(grams, counts)
        cosines = self.prototypes @ profile / max(np.linalg.norm(profile), 1e-9)
        best = int(np.argmax(cosines))
        return self.languages[best], float(np.clip(cosines[best], 0.0, 1.0))


def fit(labelled: DataFrame) -> LanguageModel:
    """Prototypes from all rows of ``labelled`` (text, lang) that name a language.

    The tasks count trigrams, of which there are at most 2 ** 18 per language.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column("lang").unique():
                texts = batch.column("text").filter(pc.equal(batch.column("lang"), lang))
                grams, n = np.unique(np.concatenate([_trigrams(t.as_py()) for t in texts]), return_counts=True)
                same = pa.array([lang.as_py()] * len(grams), pa.string())
                yield pa.record_batch([same, pa.array(grams, pa.int32()), pa.array(n)], ["lang", "gram", "n"])

    found = (
        labelled.filter("lang IS NOT NULL")
        .select("lang", "text")
        .mapInArrow(counted, "lang string, gram int, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(set(found["lang"]))
    prototypes = np.zeros((len(languages), DIMENSIONS))
    for k, lang in enumerate(languages):
        own = found[found["lang"] == lang].sort_values("gram")
        prototypes[k] = _profile(own["gram"].to_numpy(), own["n"].to_numpy())
    return LanguageModel(languages, prototypes / np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9))


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """One row (doc_id, lang_pred, score) per row of ``documents`` (doc_id, text).

    NULL texts and texts without a letter are ``und`` with score 0.  Equal cosines go to
    the language that sorts first.  Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch.column("text")]
            columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.record_batch([batch.column("doc_id"), *columns], ["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(predicted, "doc_id long, lang_pred string, score double")
